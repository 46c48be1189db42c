"""Per-business features of the meta-model, in its training and scoring forms.

Training and scoring deliberately differ (the scoring job was written apart
from training and the ranking depends on its exact form):

=====  ==========================  =======================  ======================
 #     feature                     training (all records)   scoring (one category)
=====  ==========================  =======================  ======================
 1     business_review_count       review_count             review_count
 2     average_business_rating     imputed weighted rating  declared stars
 3     normalized_review_count     / max over all records   / max over the category
 4     rating_deviation            #2 - mean of #2          #2 - mean stars of all
 5     rating_review_interaction   #4 * #3                  #4 * #3
 6     std_dev_of_ratings          sample std of stars      same
 7     review_text_avg_length      null text skipped        null text counts 0
 8-9   user means                  global user means        same
=====  ==========================  =======================  ======================

Table-wide scalars are one-row aggregates used as scalar subqueries
(``DataFrame.scalar``): Spark computes each once, merges subqueries over the
same input and inlines the value, so no join is needed to attach them.  The
per-business review statistics are one aggregation joined to the business
records.  Any null, NaN or division by zero left in a feature is 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null, zero_if_missing
from reviewlens.operators.aggregates import business_review_aggregates, review_stats, user_globals
from reviewlens.operators.partitioning import materialize
from reviewlens.schemas import META_FEATURES


def enrich_business(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every cleaned business record (all its columns) with its review aggregates.

    The aggregates are null for a business without reviews; reviews of
    unknown businesses fall away in the left join.
    """
    stats = business_review_aggregates(reviews)
    return business.join(stats, "business_id", "left")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds every column of the one-row table ``one_row`` to each row of ``df`` as a scalar subquery."""
    for name in one_row.columns:
        df = df.withColumn(name, one_row.select(name).scalar())
    return df


def impute_unreviewed(enriched: DataFrame, business: DataFrame) -> DataFrame:
    """Unreviewed records get min(stars over all records) - 1; missing statistics become 0."""
    penalty = business.agg((F.min(finite_or_null("stars")) - 1.0).alias("_penalty"))
    return (
        attach_scalars(enriched, penalty)
        .withColumn("weighted_rating", F.coalesce(F.col("weighted_rating"), F.col("_penalty")))
        .withColumn("std_dev_of_ratings", F.coalesce(F.col("std_dev_of_ratings"), F.lit(0.0)))
        .withColumn("review_text_avg_length", F.coalesce(F.col("review_text_avg_length"), F.lit(0.0)))
        .drop("_penalty")
    )


def reviews_of(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """The reviews of the businesses in ``records``; the others leave before anything is grouped."""
    return reviews.join(records.select("business_id"), "business_id", "left_semi")


def imputed_business(business: DataFrame, reviews: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """enrich_business followed by impute_unreviewed.

    ``records`` picks some of the ``business`` records; only their reviews are
    grouped, while the penalty still comes from all records.
    """
    if records is None:
        return impute_unreviewed(enrich_business(business, reviews), business)
    return impute_unreviewed(enrich_business(records, reviews_of(reviews, records)), business)


def relative_features(
    table: DataFrame, rating: str, mean_rating: str, max_count: str, count: str = "review_count"
) -> DataFrame:
    """Adds normalized_review_count, rating_deviation and rating_review_interaction.

    ``mean_rating`` and ``max_count`` name columns that hold the table-wide
    scalars (see ``attach_scalars``).
    """
    norm = F.try_divide(F.col(count).cast("double"), F.col(max_count).cast("double"))
    dev = F.col(rating) - F.col(mean_rating)
    return (
        table.withColumn("normalized_review_count", zero_if_missing(norm))
        .withColumn("rating_deviation", zero_if_missing(dev))
        .withColumn(
            "rating_review_interaction",
            zero_if_missing(F.col("rating_deviation") * F.col("normalized_review_count")),
        )
    )


def business_relative_features(business: DataFrame) -> DataFrame:
    """Relative position of each record against all records: count share, star deviation, product."""
    scalars = business.agg(
        F.avg(finite_or_null("stars")).alias("_mean"), F.max("review_count").alias("_max")
    )
    out = relative_features(attach_scalars(business, scalars), "stars", "_mean", "_max")
    return out.select(
        "business_id", "line_no", "normalized_review_count", "rating_deviation", "rating_review_interaction"
    )


def _user_means(users: DataFrame) -> DataFrame:
    return user_globals(users).select(
        F.col("mean_review_count").alias("user_review_count"),
        F.col("mean_average_stars").alias("user_average_rating"),
    )


def _finish(df: DataFrame, extra: list[str]) -> DataFrame:
    cols = [zero_if_missing(c).alias(c) for c in META_FEATURES]
    return df.select("business_id", "line_no", *cols, *extra)


def training_features(business: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Nine features and the label (the imputed weighted rating) for every cleaned business record.

    The imputed per-record table is stored once (``materialize``) because its
    mean and maximum feed every row.
    """
    imputed = materialize(imputed_business(business, reviews))
    scalars = imputed.agg(
        F.avg("weighted_rating").alias("_mean"), F.max("review_count").alias("_max")
    )
    df = (
        attach_scalars(attach_scalars(imputed, scalars), _user_means(users))
        .withColumn("business_review_count", F.col("review_count").cast("double"))
        .withColumn("average_business_rating", F.col("weighted_rating"))
    )
    df = relative_features(df, "average_business_rating", "_mean", "_max")
    df = df.withColumn("label", zero_if_missing("average_business_rating"))
    return _finish(df, ["label"])


def scoring_base(
    business: DataFrame, reviews: DataFrame, users: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Per-record inputs of the scoring features that do not depend on the category.

    Review statistics count null text as length 0 and are 0 for a business
    without reviews; the star mean is taken over all records.  ``records``
    picks some of the ``business`` records; only their reviews are grouped.
    """
    if records is not None:
        reviews = reviews_of(reviews, records)
    stats = review_stats(reviews, null_text_as_zero=True)
    mean_stars = business.agg(F.avg(finite_or_null("stars")).alias("_mean"))
    described = business if records is None else records
    return (
        attach_scalars(attach_scalars(described.join(stats, "business_id", "left"), mean_stars), _user_means(users))
        .withColumn("std_dev_of_ratings", F.coalesce(F.col("std_dev_of_ratings"), F.lit(0.0)))
        .withColumn("review_text_avg_length", F.coalesce(F.col("review_text_avg_length"), F.lit(0.0)))
        .withColumn("business_review_count", F.col("review_count").cast("double"))
        .withColumn("average_business_rating", F.col("stars"))
    )


def scoring_features(category_records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scoring features of one category's records (output of ``scoring_base`` filtered to it).

    The review count is normalised by the maximum within the category.
    ``extra`` names record columns to carry along (e.g. stars for ranking).
    """
    cat_max = category_records.agg(F.max("review_count").alias("_max"))
    df = attach_scalars(category_records, cat_max)
    df = relative_features(df, "average_business_rating", "_mean", "_max")
    return _finish(df, list(extra))


def scoring_features_by_category(members: DataFrame) -> DataFrame:
    """Scoring features of every (category, record) pair of ``members``.

    ``members`` is ``scoring_base`` exploded to one row per category name the
    record carries.  The per-category maximum is a grouped aggregate joined
    back on the category; AQE broadcasts it when it is small and splits a hot
    category's partition otherwise.
    """
    cat_max = members.groupBy("category").agg(F.max("review_count").alias("_max"))
    df = members.join(cat_max, "category")
    df = relative_features(df, "average_business_rating", "_mean", "_max")
    cols = [zero_if_missing(c).alias(c) for c in META_FEATURES]
    return df.select("category", "business_id", "line_no", "stars", "review_count", *cols)
