"""Cleaning the raw exports into the tables the jobs use.

Cleaning is a projection (and for reviews a filter) fused into the scan's
stage; nothing is deduplicated, trimmed or reordered.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null, parse_time_strict

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date"]
REQUIRED_FOR_RANKING = ["categories", "review_count", "stars"]


def clean_business(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Five business columns plus the record position; null categories become 'Unknown'.

    ``keep`` names further raw columns to carry unchanged (e.g. city, state).
    """
    return raw.select(
        "business_id",
        "name",
        finite_or_null("stars").alias("stars"),
        F.coalesce(F.col("categories"), F.lit("Unknown")).alias("categories"),
        F.col("review_count").cast("long").alias("review_count"),
        F.col("line_no").cast("long").alias("line_no"),
        *keep,
    )


def review_complete():
    """True for a review row that cleaning keeps (none of the six columns missing)."""
    return _review_complete()


def _review_complete():
    cond = F.lit(True)
    for c in REVIEW_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.col("stars"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Six review columns; a row with any of them null (or NaN stars) is dropped."""
    return raw.select(*REVIEW_COLUMNS).filter(_review_complete())


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """The review rows clean_reviews drops, with the first missing column as the reason."""
    reason = F.lit(None).cast("string")
    for c in reversed(REVIEW_COLUMNS):
        missing = F.col(c).isNull() | (F.isnan(F.col(c)) if c == "stars" else F.lit(False))
        reason = F.when(missing, F.lit(c)).otherwise(reason)
    return raw.select(*REVIEW_COLUMNS).filter(~_review_complete()).withColumn("reason", reason)


def clean_users(raw: DataFrame) -> DataFrame:
    """Four user columns; nulls pass through and NaN average_stars becomes null."""
    return raw.select(
        "user_id",
        F.col("review_count").cast("long").alias("review_count"),
        finite_or_null("average_stars").alias("average_stars"),
        F.col("fans").cast("long").alias("fans"),
    )


def clean_tips(raw: DataFrame) -> DataFrame:
    """Business, text and parsed date of each tip; a date that does not parse fails the job."""
    return raw.select("business_id", "text", parse_time_strict("date", "tip date").alias("date"))


def checkin_count(date="date"):
    """Check-in times in one record: 1 + the number of commas (null date gives null)."""
    c = F.col(date)
    return F.when(c.isNotNull(), F.size(F.split(c, ",", -1)).cast("long"))


def checkin_counts(raw: DataFrame) -> DataFrame:
    """One row per check-in record with its count of check-in times; no grouping."""
    return raw.select("business_id", checkin_count().alias("checkin_count"))


def missing_columns(df: DataFrame, required=REQUIRED_FOR_RANKING) -> list[str]:
    return [c for c in required if c not in df.columns]


def require_columns(df: DataFrame, required=REQUIRED_FOR_RANKING) -> DataFrame:
    """Fails, naming the missing ones, unless every required column exists."""
    missing = missing_columns(df, required)
    if missing:
        raise KeyError(f"business table lacks required columns: {', '.join(missing)}")
    return df


def filter_category(business: DataFrame, category: str, literal: bool = False) -> DataFrame:
    """Records whose category list contains a match of ``category`` as a regular expression.

    The search is unanchored and ignores case with Unicode case folding; the
    pattern is trimmed of outer white space first.  With ``literal`` the text
    stands for itself, brackets and ``+`` included.  Null lists never match.
    """
    pattern = "(?iu)" + (re.escape(category.strip()) if literal else category.strip())
    return business.filter(F.col("categories").isNotNull() & F.col("categories").rlike(pattern))
