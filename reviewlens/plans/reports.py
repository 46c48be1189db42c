"""Relational jobs: cleaning views, per-business statistics, features, rankings and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import review_weight
from reviewlens.operators import activity, aggregates, categories, cleaning, features, quality, ranking, sketches
from reviewlens.operators.histogram import histogram
from reviewlens.operators.partitioning import materialize
from reviewlens.plans import inputs
from reviewlens.plans.inputs import DEFAULT_CATEGORY
from reviewlens.workspace import store_table

# ---------------------------------------------------------------- cleaning


def clean_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned business records: five columns plus line_no, null categories as 'Unknown'."""
    return inputs.business(spark, data_dir)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews: six columns, rows with any of them missing dropped."""
    return inputs.reviews(spark, data_dir)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned users: four columns, nulls kept."""
    return inputs.users(spark, data_dir)


def clean_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips with business, text and parsed date."""
    return cleaning.clean_tips(inputs.raw(spark, data_dir, "tips"))


def checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of check-in times of every check-in record."""
    return cleaning.checkin_counts(inputs.raw(spark, data_dir, "checkins"))


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows that cleaning drops, with the first missing column; written as a quarantine table."""
    return store_table(cleaning.rejected_reviews(inputs.raw(spark, data_dir, "reviews")), data_dir, "quarantine", "rejected_reviews")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column the ranking needs, telling whether the business table has it.

    Fails, naming the missing columns, when any is absent.
    """
    table = inputs.raw(spark, data_dir, "businesses")
    cleaning.require_columns(table)
    rows = [(c, c in table.columns) for c in cleaning.REQUIRED_FOR_RANKING]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def filter_category(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, literal: bool = False
) -> DataFrame:
    """Cleaned business records whose category list matches ``category`` (regex or literal text, any case)."""
    return cleaning.filter_category(inputs.business(spark, data_dir), category, literal)


# ---------------------------------------------------------------- per-business statistics


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted mean stars per business over all review rows."""
    return aggregates.weighted_rating(inputs.raw(spark, data_dir, "reviews"))


def review_stats_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star spread and mean text length per business, null text skipped."""
    return aggregates.review_stats(inputs.raw(spark, data_dir, "reviews"), null_text_as_zero=False)


def review_stats_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star spread and mean text length per business, null text counted as 0."""
    return aggregates.review_stats(inputs.raw(spark, data_dir, "reviews"), null_text_as_zero=True)


def review_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with its rating weight."""
    return aggregates.review_weights(inputs.raw(spark, data_dir, "reviews"))


def business_globals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and mean declared stars and maximum review count over cleaned records."""
    return aggregates.business_globals(inputs.business(spark, data_dir))


def user_globals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of declared review count and average stars over all users."""
    return aggregates.user_globals(inputs.raw(spark, data_dir, "users"))


def enrich_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned business records with their review aggregates."""
    b, r, _ = inputs.cleaned(spark, data_dir)
    return features.enrich_business(b, r).select(
        "business_id", "line_no", "stars", "review_count", "weighted_rating", "std_dev_of_ratings", "review_text_avg_length"
    )


def impute_unreviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records with the penalty rating for unreviewed businesses."""
    b, r, _ = inputs.cleaned(spark, data_dir)
    return features.imputed_business(b, r).select(
        "business_id", "line_no", "weighted_rating", "std_dev_of_ratings", "review_text_avg_length"
    )


def relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-count share, star deviation and their product for every record."""
    return features.business_relative_features(inputs.business(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine meta-model features and the label, training definition."""
    b, r, u = inputs.cleaned(spark, data_dir)
    return features.training_features(b, r, u)


def _category_scoring_features(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    b, r, u = inputs.cleaned(spark, data_dir)
    return features.scoring_features(features.scoring_base(b, r, u, cleaning.filter_category(b, category)))


def scoring_features(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The nine meta-model features of one category's records, scoring definition."""
    return _category_scoring_features(spark, data_dir, category)


# ---------------------------------------------------------------- ranking without a model


def _category_weighted(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    b, r, _ = inputs.cleaned(spark, data_dir)
    return features.imputed_business(b, r, cleaning.filter_category(b, category))


def _category_scores(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    # The category's scores feed both their range and every row: store them once.
    rows = _category_weighted(spark, data_dir, category).withColumnRenamed("weighted_rating", "score")
    return materialize(rows.select("business_id", "line_no", "stars", "review_count", "score"))


def rescale_scores(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Min-max rescaled weighted ratings of one category's records, 0.5 to 5.0."""
    scored = _category_scores(spark, data_dir, category)
    return ranking.rescale_scores(scored, "score").select("business_id", "line_no", "score", "trendiness_score")


def lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned record with the name of the latest raw record of its business id."""
    b = inputs.business(spark, data_dir)
    raw = inputs.raw(spark, data_dir, "businesses")
    return ranking.lookup_names(b.select("business_id", "line_no"), raw).select("business_id", "line_no", "name")


def top_businesses(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Ten best records of a category by rescaled weighted rating, then stars, count and id."""
    raw = inputs.raw(spark, data_dir, "businesses")
    rescaled = ranking.rescale_scores(_category_scores(spark, data_dir, category), "score")
    order = ranking.ranking_order("trendiness_score", "stars", "review_count")
    return ranking.top_k_named(rescaled, raw, 10, order).select("name", "stars", "review_count", "trendiness_score")


def score_histogram(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Thirty-bin histogram of a category's rescaled weighted ratings."""
    return histogram(rescale_scores(spark, data_dir, category), "trendiness_score", 30)


def category_top_weighted(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Ten records of a category with the best length-weighted rating."""
    rows = _category_weighted(spark, data_dir, category)
    order = ranking.ranking_order("weighted_rating", "stars", "review_count", ascending=("business_id", "line_no"))
    return ranking.top_k(rows, 10, order).select("business_id", "name", "stars", "review_count", "weighted_rating")


def rank_categories(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """For every category name, the ``k`` of the ``business`` records with the best length-weighted rating."""
    members = categories.category_members(features.imputed_business(business, reviews))
    order = ranking.ranking_order("weighted_rating", "stars", "review_count", ascending=("business_id", "line_no"))
    return ranking.top_k_per_group(members, "category", k, order).select(
        "category", "rank", "business_id", "line_no", "weighted_rating"
    )


def all_category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every category name, the ten records with the best length-weighted rating."""
    return rank_categories(inputs.business(spark, data_dir), inputs.reviews(spark, data_dir))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records and distinct businesses per category name."""
    return categories.category_sizes(inputs.business(spark, data_dir))


# ---------------------------------------------------------------- distributions and trends


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bin histogram of review stars over the observed range."""
    return histogram(inputs.raw(spark, data_dir, "reviews"), "stars", 5)


def category_rating_distribution(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Five-bin histogram of the declared stars of one category's records."""
    return histogram(filter_category(spark, data_dir, category), "stars", 5)


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review stars per calendar year."""
    return aggregates.yearly_rating_trend(inputs.raw(spark, data_dir, "reviews"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and mean stars per calendar month."""
    return aggregates.monthly_rating_trend(inputs.raw(spark, data_dir, "reviews"))


def business_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews and their mean stars per business and year."""
    return aggregates.business_yearly_trend(inputs.reviews(spark, data_dir))


def yearly_trend_by_category(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Cleaned reviews and mean stars per year for the businesses of one category.

    A left semi join counts each review once even when its business has
    several matching records.
    """
    ids = filter_category(spark, data_dir, category).select("business_id")
    rows = inputs.reviews(spark, data_dir).join(ids, "business_id", "left_semi")
    return aggregates.yearly_rating_trend(rows, with_counts=True)


# ---------------------------------------------------------------- activity and quality


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, total check-ins and first and last check-in per business id."""
    return activity.checkin_totals(inputs.raw(spark, data_dir, "checkins"))


def tip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip volume, authors, first and last tip and compliments per business id."""
    return activity.tip_activity(inputs.raw(spark, data_dir, "tips"))


def business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per business: current record, review rows, weighted rating, check-ins, tips."""
    raw_b = inputs.raw(spark, data_dir, "businesses")
    raw_r = inputs.raw(spark, data_dir, "reviews")
    current = quality.current_business(raw_b)
    # One pass over the raw reviews: all rows are counted, and the weighted
    # rating sums only the rows that cleaning keeps.
    kept = cleaning.review_complete()
    w = review_weight("text")
    rows = raw_r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_review_rows"),
        F.sum(F.when(kept, F.col("stars") * w)).alias("_wsum"),
        F.sum(F.when(kept, w)).alias("_w"),
    ).select("business_id", "n_review_rows", (F.coalesce(F.col("_wsum"), F.lit(0.0)) / F.col("_w")).alias("weighted_rating"))
    ck = cleaning.checkin_counts(inputs.raw(spark, data_dir, "checkins"))
    checkins = ck.groupBy("business_id").agg(F.sum("checkin_count").alias("checkin_total"))
    tips = inputs.raw(spark, data_dir, "tips").groupBy("business_id").agg(F.count(F.lit(1)).alias("tip_count"))
    return (
        current.join(rows, "business_id", "left")
        .join(checkins, "business_id", "left")
        .join(tips, "business_id", "left")
        .select(
            "business_id",
            "name",
            "stars",
            F.col("review_count").cast("long").alias("review_count"),
            F.coalesce(F.col("n_review_rows"), F.lit(0)).cast("long").alias("n_review_rows"),
            "weighted_rating",
            F.coalesce(F.col("checkin_total"), F.lit(0)).cast("long").alias("checkin_total"),
            F.coalesce(F.col("tip_count"), F.lit(0)).cast("long").alias("tip_count"),
        )
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a null or unknown business id; written as a side table."""
    orphans = quality.orphan_reviews(inputs.raw(spark, data_dir, "reviews"), inputs.raw(spark, data_dir, "businesses"))
    return store_table(orphans, data_dir, "side", "orphan_reviews")


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids on several rows, with the number of distinct rows among them."""
    return quality.duplicate_reviews(inputs.raw(spark, data_dir, "reviews"))


def duplicate_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids exported in several records."""
    return quality.duplicate_businesses(inputs.raw(spark, data_dir, "businesses"))


def review_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared review count against the cleaned reviews present, per business id."""
    return quality.review_count_drift(inputs.raw(spark, data_dir, "businesses"), inputs.reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and approximate distinct reviewers per business."""
    return sketches.approx_distinct_reviewers(inputs.raw(spark, data_dir, "reviews"))


def approx_distinct_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and approximate distinct reviewers per year."""
    return sketches.approx_distinct_users_by_year(inputs.raw(spark, data_dir, "reviews"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cleaned review text length per business."""
    return sketches.approx_text_length_quantiles(inputs.reviews(spark, data_dir))


# ---------------------------------------------------------------- added reports


def rank_category_by_city(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, k: int = 10) -> DataFrame:
    """Per market (city and state of the record), the ``k`` records of a category with the best weighted rating.

    Records match the category as in ``filter_category``; ratings are the
    imputed length-weighted ratings; ties fall to stars, review count,
    business id and line_no.  A market that holds a third of all records is
    cut to ``k`` rows per input partition before the shuffle.
    """
    b = cleaning.clean_business(inputs.raw(spark, data_dir, "businesses"), keep=("city", "state"))
    rows = features.imputed_business(b, inputs.reviews(spark, data_dir), cleaning.filter_category(b, category))
    order = ranking.ranking_order("weighted_rating", "stars", "review_count", ascending=("business_id", "line_no"))
    return ranking.top_k_per_group(rows, ["city", "state"], k, order).select(
        "city", "state", "rank", "business_id", "line_no", "name", "weighted_rating"
    )


def business_rating_momentum(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Per business: all-time weighted rating against the weighted rating of the last ``days`` days.

    The window ends at the newest cleaned review in the table; ``momentum`` is
    recent minus all-time, null when the business has no recent review.  One
    aggregation with conditional sums; the cut-off is a scalar subquery.
    """
    from reviewlens.functions import parse_time_strict, review_weight

    clean = inputs.reviews(spark, data_dir).withColumn("_t", parse_time_strict("date")).withColumn("_w", review_weight("text"))
    cutoff = clean.agg(F.max("_t") - F.make_interval(days=F.lit(days))).scalar()
    recent = F.col("_t") > F.col("_cutoff")
    agg = (
        clean.withColumn("_cutoff", cutoff)
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(recent.cast("long")).alias("n_recent"),
            (F.sum(F.col("stars") * F.col("_w")) / F.sum("_w")).alias("weighted_rating"),
            F.try_divide(F.sum(F.when(recent, F.col("stars") * F.col("_w"))), F.sum(F.when(recent, F.col("_w")))).alias("recent_weighted_rating"),
        )
    )
    return agg.withColumn("momentum", F.col("recent_weighted_rating") - F.col("weighted_rating"))


def elite_reviewer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: cleaned reviews, those written by users with an elite year, and their share.

    Reviews are first counted per (business, author), so the join with users
    moves one row per pair instead of one per review.
    """
    pairs = inputs.reviews(spark, data_dir).groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    elite = (
        inputs.raw(spark, data_dir, "users")
        .filter(F.trim(F.coalesce(F.col("elite"), F.lit(""))) != "")
        .select("user_id", F.lit(True).alias("_elite"))
    )
    return (
        pairs.join(elite, "user_id", "left")
        .groupBy("business_id")
        .agg(
            F.sum("_n").cast("long").alias("n_reviews"),
            F.coalesce(F.sum(F.when(F.col("_elite"), F.col("_n"))), F.lit(0)).cast("long").alias("n_elite_reviews"),
        )
        .withColumn("elite_share", F.col("n_elite_reviews") / F.col("n_reviews"))
    )


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "finite_or_null"}]
