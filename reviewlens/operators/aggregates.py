"""Per-business and table-wide aggregates over reviews, businesses and users.

Every aggregate here is algebraic (sum, count, min, max, moments), so Spark
combines it map-side before the shuffle: a business holding a third of all
reviews costs one partial row per input partition, not a hot reducer.
Null group keys are dropped and NaN ratings count as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null, parse_time_strict, review_weight, text_length


def review_weights(reviews: DataFrame) -> DataFrame:
    """Every review row with its rating weight (text length, 1 for null or empty text)."""
    return reviews.withColumn("weight", review_weight("text"))


def _weighted_parts():
    w = review_weight("text")
    stars = finite_or_null("stars")
    return [
        F.sum(F.when(stars.isNotNull(), stars * w)).alias("_wsum"),
        F.sum(w).alias("_w"),
    ]


def _weighted_value():
    return (F.coalesce(F.col("_wsum"), F.lit(0.0)) / F.col("_w")).alias("weighted_rating")


def weighted_rating(reviews: DataFrame) -> DataFrame:
    """Length-weighted mean stars per business: sum(stars * w) / sum(w).

    A row with null stars still adds its weight to the denominator; the value
    is 0 when no row of the business has stars.
    """
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(*_weighted_parts())
        .select("business_id", _weighted_value())
    )


def weighted_rating_of(chosen: str) -> Column:
    """The length-weighted mean stars of a group's rows where ``chosen`` is true, as an aggregate; null if there are none."""
    weight = F.when(F.col(chosen), review_weight("text"))
    return F.sum(weight * F.col("stars")) / F.sum(weight)


def review_stats(reviews: DataFrame, null_text_as_zero: bool = False) -> DataFrame:
    """Sample standard deviation of stars and mean text length per business.

    Training skips null text in the mean; scoring counts it as length 0.
    """
    length = text_length("text")
    if null_text_as_zero:
        length = F.coalesce(length, F.lit(0))
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.stddev_samp(finite_or_null("stars")).alias("std_dev_of_ratings"),
            F.avg(length).alias("review_text_avg_length"),
        )
    )


def business_review_aggregates(reviews: DataFrame) -> DataFrame:
    """weighted_rating, std_dev_of_ratings and review_text_avg_length in a single aggregation."""
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            *_weighted_parts(),
            F.stddev_samp(finite_or_null("stars")).alias("std_dev_of_ratings"),
            F.avg(text_length("text")).alias("review_text_avg_length"),
        )
        .select("business_id", _weighted_value(), "std_dev_of_ratings", "review_text_avg_length")
    )


def business_globals(business: DataFrame) -> DataFrame:
    """One row: minimum and mean declared stars and maximum declared review count."""
    stars = finite_or_null("stars")
    return business.agg(
        F.min(stars).alias("min_stars"),
        F.avg(stars).alias("mean_stars"),
        F.max("review_count").cast("long").alias("max_review_count"),
    )


def user_globals(users: DataFrame) -> DataFrame:
    """One row: unweighted means of declared review count and declared average stars."""
    return users.agg(
        F.avg("review_count").alias("mean_review_count"),
        F.avg(finite_or_null("average_stars")).alias("mean_average_stars"),
    )


def _year(date):
    return F.year(parse_time_strict(date)).cast("long")


def yearly_rating_trend(reviews: DataFrame, with_counts: bool = False) -> DataFrame:
    """Mean stars per calendar year of the review date, ascending; null dates are skipped."""
    aggs = [F.avg(finite_or_null("stars")).alias("avg_stars")]
    if with_counts:
        aggs.insert(0, F.count(F.lit(1)).alias("n_reviews"))
    return (
        reviews.withColumn("year", _year("date"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(*aggs)
        .orderBy("year")
    )


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Review volume and mean stars per calendar month ('YYYY-MM')."""
    month = F.date_format(parse_time_strict("date"), "yyyy-MM")
    return (
        reviews.withColumn("month", month)
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(finite_or_null("stars")).alias("avg_stars"))
        .orderBy("month")
    )


def business_yearly_trend(reviews: DataFrame) -> DataFrame:
    """Per business and year: the number of reviews and their mean stars."""
    return (
        reviews.withColumn("year", _year("date"))
        .filter(F.col("business_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("business_id", "year")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(finite_or_null("stars")).alias("avg_stars"))
    )
