"""Scalar column expressions used across the review jobs.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of every time stamp in the exports: zone-less, second precision.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NaN becomes null; every other value (null included) is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def zero_if_missing(c) -> Column:
    """Null, NaN and infinities become 0.0 (model features must be finite)."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def text_length(c) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(_col(c)).cast("long")


def review_weight(text) -> Column:
    """Weight of a review in rating averages: its text length, 1 for null or empty text."""
    n = F.length(_col(text)).cast("long")
    return F.when(n.isNull() | (n == 0), F.lit(1).cast("long")).otherwise(n)


def parse_time_strict(c, what: str = "time") -> Column:
    """Zone-less time stamp from export text; non-null text that does not parse fails the job."""
    c = _col(c)
    ok = F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNotNull()
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(ok, F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)))
        .otherwise(F.raise_error(F.concat(F.lit(f"unparsable {what}: "), c)).cast("timestamp_ntz"))
    )


def category_names(categories) -> Column:
    """Distinct normalised category names of one record.

    The list is split at commas; each piece is trimmed of outer white space and
    lowercased, and empty pieces are skipped.
    """
    pieces = F.split(_col(categories), ",", -1)
    names = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(names, lambda p: p != ""))
