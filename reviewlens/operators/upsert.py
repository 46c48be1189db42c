"""Merging a newer delivery into a stored table by key.

The stored and incoming rows are unioned with a priority and reduced per key
with ``max(struct(priority, position, ...))``, an algebraic aggregate that
combines map-side, so a key repeated across a third of the rows is no hot
spot.  Each merge is a pure function of (stored, delivery), and applying the
same delivery again gives the same table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key``, restricted to ``columns``."""
    columns = [c for c in columns if c != key]
    packed = F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("_row")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key of either side: the incoming row with the highest line_no, else the stored one.

    Both sides carry ``line_no``; incoming rows always outrank stored rows.
    The result has ``columns`` and a ``from_feed`` flag.
    """
    cols = [key, "line_no", *[c for c in columns if c != key]]
    s = stored.filter(F.col(key).isNotNull()).select(*cols).withColumn("from_feed", F.lit(False))
    i = incoming.filter(F.col(key).isNotNull()).select(*cols).withColumn("from_feed", F.lit(True))
    merged = latest_by_key(s.unionByName(i), key, ["from_feed", "line_no"], [c for c in cols if c != key] + ["from_feed"])
    return merged.select(key, *[c for c in columns if c != key], "from_feed")


def replace_by_key(stored: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every stored row of a delivered key is replaced by that key's latest incoming row (once).

    Stored rows of other keys stay as they are, repeats included.
    """
    latest = latest_by_key(incoming.filter(F.col(key).isNotNull()), key, ["line_no"], columns)
    kept = stored.join(latest.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(latest.select(*columns))
