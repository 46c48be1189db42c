"""Approximate distinct counts and quantiles.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) with
2^14 buckets: a sketch keeps exact coupons while a group is small and
switches to a fixed 16 KB dense form beyond that, with a relative standard
error of about 0.8%, so every estimate stays well inside 5% of the exact
count.  Quantiles use Spark's mergeable quantile summaries.  Both kinds of
sketch merge map-side like a sum: a hot business or year costs one small
sketch per input partition, never a collected group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.aggregates import _year
from reviewlens.functions import text_length

HLL_LG_BUCKETS = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per business: exact review rows and approximate distinct reviewers."""
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            _distinct_estimate("user_id"),
        )
    )


def _distinct_estimate(c: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_BUCKETS)).cast("double").alias("distinct_users")


def approx_distinct_users_by_year(reviews: DataFrame) -> DataFrame:
    """Per year of the review date: exact review rows and approximate distinct reviewers."""
    return (
        reviews.withColumn("year", _year("date"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            _distinct_estimate("user_id"),
        )
    )


def approx_text_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Per business: review rows and approximate median and 90th percentile of text length."""
    q = F.percentile_approx(text_length("text"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("_q"))
        .select(
            "business_id",
            "n_reviews",
            F.col("_q")[0].cast("long").alias("median_length"),
            F.col("_q")[1].cast("long").alias("p90_length"),
        )
    )
