"""Data-quality reports: orphaned reviews, duplicated keys and count drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null
from reviewlens.operators.ranking import latest_records


def orphan_reviews(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Review rows the business join ignores: a null business_id or an id of no business record."""
    reason = F.when(F.col("business_id").isNull(), "null_business").otherwise("unknown_business")
    known = business.select("business_id").distinct()
    unmatched = reviews.select("review_id", "business_id").join(known, "business_id", "left_anti")
    return unmatched.select("review_id", "business_id", reason.alias("reason"))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more rows, with the number of distinct whole rows among them.

    Rows are told apart by a digest of all their columns, so one pass over the
    reviews suffices and no text is shuffled.  Nulls are equal to each other
    and differ from empty text; NaN equals NaN.
    """
    digest = F.sha2(F.to_json(F.struct(*reviews.columns)), 256)
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(digest).alias("n_distinct_rows"))
        .filter(F.col("n_rows") >= 2)
    )


def duplicate_businesses(business: DataFrame) -> DataFrame:
    """Business ids exported in several records, with first and last positions and a name change flag."""
    first = F.min(F.struct("line_no", "name")).alias("_first")
    last = F.max(F.struct("line_no", "name")).alias("_last")
    return (
        business.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_records"), first, last)
        .filter(F.col("n_records") >= 2)
        .select(
            "business_id",
            "n_records",
            F.col("_first.line_no").alias("first_line_no"),
            F.col("_last.line_no").alias("last_line_no"),
            (~F.col("_last.name").eqNullSafe(F.col("_first.name"))).alias("name_changed"),
        )
    )


def review_count_drift(business: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Declared review count of each business's latest record against the reviews present."""
    declared = latest_records(business, ["review_count"]).withColumnRenamed("review_count", "declared_count")
    counted = clean_reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("counted_reviews"))
    return (
        declared.join(counted, "business_id", "left")
        .select(
            "business_id",
            F.col("declared_count").cast("long").alias("declared_count"),
            F.coalesce(F.col("counted_reviews"), F.lit(0)).cast("long").alias("counted_reviews"),
        )
        .withColumn("difference", F.col("declared_count") - F.col("counted_reviews"))
    )


def current_business(business: DataFrame) -> DataFrame:
    """Latest record per business id: name, stars (NaN as null) and review_count."""
    latest = latest_records(business, ["name", "stars", "review_count"])
    return latest.withColumn("stars", finite_or_null("stars"))
