"""Reports on change and contrast: rising categories and businesses, busy hours, complaint terms, fair ratings, forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import parse_time_strict, tokens
from reviewlens.ml import text_model
from reviewlens.ml.forecast import fit_forecast, yearly_examples
from reviewlens.operators import activity, aggregates, categories, ranking
from reviewlens.operators.partitioning import materialize
from reviewlens.plans import inputs


def _category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (category, business_id) once, however many records of the business name the category."""
    return categories.category_members(inputs.business(spark, data_dir)).select("category", "business_id").distinct()


def category_trend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by the change in mean review stars between the last two full years.

    The last full year is the one before the newest cleaned review's.  Reviews
    are summed per business first, so a category's size does not matter.
    """
    by_year = materialize(
        inputs.reviews(spark, data_dir)
        .groupBy("business_id", F.year(parse_time_strict("date")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    )
    last = by_year.agg(F.max("year") - 1).scalar()
    recent = by_year.withColumn("age", last - F.col("year")).filter(F.col("age").isin(0, 1))

    def of(age: int, value: str) -> Column:
        return F.sum(F.when(F.col("age") == age, F.col(value)))

    changes = (
        recent.join(_category_ids(spark, data_dir), "business_id")
        .groupBy("category")
        .agg(
            of(1, "n").alias("n_before"),
            (of(1, "total") / of(1, "n")).alias("avg_before"),
            of(0, "n").alias("n_last"),
            (of(0, "total") / of(0, "n")).alias("avg_last"),
        )
        .filter(F.col("n_before").isNotNull() & F.col("n_last").isNotNull())
        .withColumn("change", F.round(F.col("avg_last") - F.col("avg_before"), 6))
    )
    return ranking.numbered(changes, [F.desc("change"), F.asc("category")])


def trending_businesses(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Businesses ranked by growth in reviews, tips and check-ins: the latest ``days`` against as many before.

    The latest span ends at the newest event of all three tables.
    """

    def events(table: str, kind: str) -> DataFrame:
        rows = inputs.raw(spark, data_dir, table)
        time = F.explode(activity.checkin_times("date")) if kind == "checkin" else parse_time_strict("date")
        found = rows.select("business_id", time.alias("time"), F.lit(kind).alias("kind"))
        return found.filter(F.col("business_id").isNotNull() & F.col("time").isNotNull())

    every = events("reviews", "review").union(events("tips", "tip")).union(events("checkins", "checkin"))
    span = F.make_dt_interval(days=F.lit(days))
    newest = every.agg(F.max("time")).scalar()
    recent = F.col("time") > F.col("newest") - span

    def recent_of(kind: str) -> Column:
        return F.count_if(recent & (F.col("kind") == kind))

    counts = (
        every.withColumn("newest", newest)
        .filter(F.col("time") > F.col("newest") - span - span)
        .groupBy("business_id")
        .agg(
            recent_of("review").alias("recent_reviews"),
            recent_of("tip").alias("recent_tips"),
            recent_of("checkin").alias("recent_checkins"),
            F.count_if(~recent).alias("earlier_events"),
        )
    )
    n_recent = F.col("recent_reviews") + F.col("recent_tips") + F.col("recent_checkins")
    named = ranking.latest_names(inputs.raw(spark, data_dir, "businesses")).join(counts, "business_id")
    grown = named.withColumn("growth", n_recent - F.col("earlier_events"))
    return ranking.numbered(grown, [F.desc("growth"), n_recent.desc(), F.asc("business_id")])


def checkin_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins of each business by weekday (1 Monday to 7 Sunday) and hour, busiest first."""
    times = inputs.raw(spark, data_dir, "checkins").select("business_id", F.explode(activity.checkin_times("date")).alias("t"))
    hours = times.groupBy(
        "business_id", (F.weekday("t") + 1).cast("long").alias("weekday"), F.hour("t").cast("long").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_checkins"))
    business = Window.partitionBy("business_id")  # at most 7 * 24 rows
    busiest = business.orderBy(F.desc("n_checkins"), "weekday", "hour")
    return hours.withColumn("share", F.col("n_checkins") / F.sum("n_checkins").over(business)).withColumn(
        "busy_rank", F.row_number().over(busiest).cast("long")
    )


def reviewer_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars of each business, and the same corrected for how its reviewers usually rate.

    The corrected rating is the mean of all users' averages plus the mean
    distance of the business's reviews from their authors' averages.  Reviews
    by users without a known average are left out.
    """
    users = inputs.users(spark, data_dir)
    overall = aggregates.user_globals(users).select("mean_average_stars").scalar()
    known = users.filter(F.col("average_stars").isNotNull()).select("user_id", "average_stars")
    rated = inputs.reviews(spark, data_dir).select("business_id", "user_id", "stars").join(known, "user_id")
    means = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").alias("avg_stars"),
        F.avg(F.col("stars") - F.col("average_stars")).alias("distance"),
    )
    return means.select("business_id", "n_reviews", "avg_stars", (overall + F.col("distance")).alias("adjusted_rating"))


def complaint_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per category, the ``k`` terms whose share among bad reviews most exceeds that among good ones.

    Bad reviews have at most two stars, good ones at least four.  Documents are
    counted per business and term before categories are attached.
    """
    docs = inputs.reviews(spark, data_dir)
    vocab = text_model.vocabulary(docs).select("term")  # at most 1,000 rows
    judged = docs.filter((F.col("stars") <= 2) | (F.col("stars") >= 4)).select(
        "business_id", (F.col("stars") <= 2).alias("low"), F.array_distinct(tokens("text")).alias("terms")
    )
    counted = [F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("high")]
    summed = [F.sum("low").alias("low"), F.sum("high").alias("high")]
    members = _category_ids(spark, data_dir)
    totals = judged.groupBy("business_id").agg(*counted).join(members, "business_id").groupBy("category").agg(*summed)
    holding = (
        judged.select("business_id", "low", F.explode("terms").alias("term"))
        .join(F.broadcast(vocab), "term")
        .groupBy("business_id", "term")
        .agg(*counted)
        .join(members, "business_id")
        .groupBy("category", "term")
        .agg(*summed)
    )
    both = totals.filter("low > 0 and high > 0").select("category", F.col("low").alias("n_low"), F.col("high").alias("n_high"))
    shares = holding.join(both, "category").select(
        "category", "term", (F.col("low") / F.col("n_low")).alias("low_share"), (F.col("high") / F.col("n_high")).alias("high_share")
    )
    marked = shares.withColumn("excess", F.round(F.col("low_share") - F.col("high_share"), 6)).filter("excess > 0")
    return ranking.top_k_per_group(marked, "category", k, [F.desc("excess"), F.asc("term")], "term_rank").select(
        "category", "term_rank", "term", "low_share", "high_share", "excess"
    )


def forecast_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's mean stars in the last full year, forecast from its earlier reviews only.

    The model learns from the years before; reviews of the forecast year and
    later serve only as the actual values beside the forecast.
    """
    examples = materialize(yearly_examples(inputs.reviews(spark, data_dir)))
    model = fit_forecast(examples.filter("age > 0"))
    return model.transform(examples.filter("age = 0")).select(
        "business_id", "past_reviews", "past_rating", F.col("label").alias("actual_stars"), F.col("prediction").alias("predicted_stars")
    )
