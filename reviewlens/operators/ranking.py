"""Score rescaling, name lookup and top-k ranking.

Top-k per group uses ``row_number`` over a window with a filter on the rank;
Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so
each input partition sends at most k rows per group and a category holding a
third of all records never lands whole in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.partitioning import materialize


def rescale_scores(scored: DataFrame, score: str, lo: float = 0.5, hi: float = 5.0, by: list[str] | None = None) -> DataFrame:
    """Min-max rescale ``score`` into [lo, hi] as ``trendiness_score``.

    The minimum and maximum are taken over all rows, or per ``by`` group.
    When they are equal every rescaled score is null.
    """
    if by:
        bounds = scored.groupBy(*by).agg(F.min(score).alias("_score_lo"), F.max(score).alias("_score_hi"))
        df = scored.join(bounds, by)
    else:
        bounds = scored.agg(F.min(score).alias("_score_lo"), F.max(score).alias("_score_hi"))
        df = scored.withColumn("_score_lo", bounds.select("_score_lo").scalar()).withColumn(
            "_score_hi", bounds.select("_score_hi").scalar()
        )
    scaled = F.lit(lo) + F.try_divide((F.col(score) - F.col("_score_lo")) * F.lit(hi - lo), F.col("_score_hi") - F.col("_score_lo"))
    capped = F.when(scaled.isNotNull(), F.least(scaled, F.lit(float(hi))))  # rounding can pass the upper end
    return df.withColumn("trendiness_score", capped).drop("_score_lo", "_score_hi")


def latest_names(raw_business: DataFrame) -> DataFrame:
    """(business_id, name) of the record with the highest line_no per id, even if that name is null."""
    latest = F.max(F.struct("line_no", "name")).alias("_latest")
    return raw_business.groupBy("business_id").agg(latest).select("business_id", F.col("_latest.name").alias("name"))


def latest_records(raw_business: DataFrame, columns: list[str]) -> DataFrame:
    """The record with the highest line_no per business_id, restricted to ``columns``."""
    latest = F.max(F.struct("line_no", *columns)).alias("_latest")
    return raw_business.groupBy("business_id").agg(latest).select(
        "business_id", *[F.col(f"_latest.{c}").alias(c) for c in columns]
    )


def lookup_names(table: DataFrame, raw_business: DataFrame) -> DataFrame:
    """Replaces ``name`` with the latest raw record's name; rows never multiply or vanish."""
    base = table.drop("name") if "name" in table.columns else table
    return base.join(latest_names(raw_business), "business_id", "left")


def ranking_order(*keys: str, ascending: tuple[str, ...] = ("business_id",)) -> list[Column]:
    """Descending keys with nulls last, then ascending tie-breakers."""
    return [F.col(k).desc_nulls_last() for k in keys] + [F.col(k).asc_nulls_last() for k in ascending]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a per-partition top-k and one merge)."""
    return df.orderBy(*order).limit(k)


def top_k_named(df: DataFrame, raw_business: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with their latest names, which are looked up after the cut."""
    return top_k(lookup_names(top_k(df, k, order), raw_business), k, order)


def numbered(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of ``df`` numbered from 1 in ``order``.

    Rows are sorted into ranges that many tasks share; a row's number is its
    place in its range plus the sizes of the ranges before.  Only one row per
    range meets in a single task.  ``order`` should have no ties.
    """
    place = F.monotonically_increasing_id()
    ranges = materialize(df.orderBy(*order).select("*", place.alias("_place"))).withColumn("_range", F.shiftright("_place", 33))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranges.join(sizes.select("_range", before.alias("_before")), "_range")
        .select((F.col("_before") + within + 1).alias(rank_col), *df.columns)
    )


def top_k_per_group(df: DataFrame, group, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group (one column name or a list) in ``order``, numbered 1..k."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).filter(F.col(rank_col) <= k)
