"""Model jobs: the meta-model and the category ranking, text models, clusters and regressions.

Fitted models are stored under the job folder of the input; scoring jobs
load the stored model, fitting and storing it first when none exists yet.
"""


from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import parse_time_strict
from reviewlens.ml import clustering, meta_model, recommend, regression, text_model
from reviewlens.ml.persist import load_model, save_model, store_model, stored_model
from reviewlens.operators import categories, cleaning, features, ranking
from reviewlens.operators.histogram import histogram
from reviewlens.operators.partitioning import materialize
from reviewlens.plans import ingest, inputs
from reviewlens.plans.inputs import DEFAULT_CATEGORY
from reviewlens.schemas import META_FEATURES
from reviewlens.sources import jsonl
from reviewlens import workspace


RANKING_COLUMNS = ["name", "stars", "review_count", "trendiness_score"]

# ---------------------------------------------------------------- meta-model


def saved_meta_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored meta-model of ``data_dir`` (fitted and stored first if there is none)."""
    return stored_model(spark, data_dir, "meta_model", lambda: meta_model.fit_meta_model(training_features(spark, data_dir)))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b, r, u = inputs.cleaned(spark, data_dir)
    return features.training_features(b, r, u)


def train_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the meta-model; returns label and stored-model prediction per record."""
    feats = materialize(training_features(spark, data_dir))  # read by the fit and by the scoring
    model = store_model(spark, data_dir, "meta_model", meta_model.fit_meta_model(feats))
    return meta_model.predict(model, feats, ["business_id", "line_no", "label"])


def meta_model_predict(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Raw meta-model score of every record of a category (scoring features)."""
    model = saved_meta_model(spark, data_dir)
    feats = _scoring(spark, data_dir, category)
    return meta_model.predict(model, feats, ["business_id", "line_no"])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the meta-model, stores it, loads it back and scores with the fitted and the loaded one."""
    feats = training_features(spark, data_dir)
    fitted = meta_model.fit_meta_model(feats)
    path = workspace.new_run_dir(spark, data_dir, "models", "meta_model_copy")
    save_model(fitted, path)
    workspace.publish(spark, data_dir, "models", "meta_model_copy", run_path=path)
    loaded = load_model(path)
    keys = ["business_id", "line_no"]
    first = fitted.transform(feats).select(
        *keys, *META_FEATURES, F.col("prediction").alias("prediction_saved")
    )
    return loaded.transform(first).select(*keys, "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def meta_model_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-mean-square training error of the meta-model next to the spread of the label."""
    model = saved_meta_model(spark, data_dir)
    scored = meta_model.predict(model, training_features(spark, data_dir), ["label"])
    mean = scored.agg(F.avg("label")).scalar()
    return (
        scored.withColumn("_mean", mean)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.stddev_pop("label").alias("label_stddev"),
            F.sqrt(F.avg((F.col("label") - F.col("_mean")) ** 2)).alias("baseline_rmse"),
            F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        )
    )


def meta_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the impurity reduction of each of the nine features in the stored meta-model."""
    rows = meta_model.feature_importances(saved_meta_model(spark, data_dir))
    return spark.createDataFrame(rows, "feature string, importance double")


# ---------------------------------------------------------------- ranking with the model


def _scoring(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    b, r, u = inputs.cleaned(spark, data_dir)
    base = features.scoring_base(b, r, u, cleaning.filter_category(b, category))
    return features.scoring_features(base, extra=("stars", "review_count"))


def rank_category(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, k: int = 10) -> DataFrame:
    """Flagship: the ``k`` best records of a category by rescaled meta-model score.

    Checks the business table's columns, loads the stored meta-model, scores
    the category's records, rescales the scores to 0.5-5.0, takes names from
    the latest raw records and ranks by score, stars and review count.  The
    30-bin score histogram is written as a side table.
    """
    raw_business = cleaning.require_columns(inputs.raw(spark, data_dir, "businesses"))
    model = saved_meta_model(spark, data_dir)
    # The category's scores feed their range, the side histogram and the
    # ranking; storing them once in the shared folder scores them once.
    scored = materialize(
        model.transform(_scoring(spark, data_dir, category)).select("business_id", "stars", "review_count", "prediction")
    )
    rescaled = ranking.rescale_scores(scored, "prediction").select("business_id", "stars", "review_count", "trendiness_score")
    side = workspace.new_run_dir(spark, data_dir, "side", "score_histogram", _slug(category))
    histogram(rescaled, "trendiness_score", 30).write.parquet(side)
    workspace.publish(spark, data_dir, "side", "score_histogram", _slug(category), run_path=side)
    order = ranking.ranking_order("trendiness_score", "stars", "review_count")
    return ranking.top_k_named(rescaled, raw_business, k, order).select(*RANKING_COLUMNS)


def store_delivered_tables(spark: SparkSession, data_dir: str) -> str:
    """Cleans the business, review and user lines of the raw delivery and stores them; returns where."""
    run = workspace.new_run_dir(spark, data_dir, "raw_lines", "tables")
    parsed = jsonl.store_parsed(inputs.raw(spark, data_dir, "feed_lines"), f"{run}/parsed")
    jsonl.rejected_lines(parsed).write.parquet(f"{run}/quarantine")
    rows = {s: ingest.chosen_rows(parsed.filter(F.col("export") == s), s) for s in ("business", "review", "user")}
    ingest.write_cleaned(
        cleaning.clean_business(rows["business"]), cleaning.clean_reviews(rows["review"]), cleaning.clean_users(rows["user"]), run
    ).collect()
    return workspace.publish(spark, data_dir, "raw_lines", "tables", run_path=run)


def rank_from_raw_lines(spark: SparkSession, data_dir: str, category: str = "bars", reuse: bool = False) -> DataFrame:
    """From a raw delivery to the ranking of a category in one run.

    The delivery's lines are read, cleaned and stored (``reuse``: the tables
    that the last run stored serve instead), the meta-model is fitted on them
    and stored, and every record whose categories contain ``category`` as plain
    text is scored, rescaled and ranked.
    """
    tables = workspace.current(spark, data_dir, "raw_lines", "tables") if reuse else store_delivered_tables(spark, data_dir)
    if tables is None:
        raise FileNotFoundError(f"no stored tables of an earlier delivery for {data_dir}")
    b, r, u = ingest.read_cleaned(spark, tables)
    model = store_model(spark, data_dir, "raw_lines_meta_model", meta_model.fit_meta_model(features.training_features(b, r, u)))
    chosen = features.scoring_base(b, r, u, cleaning.filter_category(b, category, literal=True))
    extra = ["stars", "review_count"]
    scored = meta_model.predict(model, features.scoring_features(chosen, extra=tuple(extra)), ["line_no", "business_id", *extra])
    rescaled = ranking.lookup_names(ranking.rescale_scores(materialize(scored), "prediction"), b)
    order = ranking.ranking_order("trendiness_score", *extra, ascending=("business_id", "line_no"))
    return ranking.numbered(rescaled, order).select(
        "line_no", "rank", "business_id", "name", *extra, "trendiness_score"
    )


def _slug(category: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in category.strip().lower()) or "_all"


def rank_every_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The flagship ranking for every category name at once (exact normalised name membership)."""
    model = saved_meta_model(spark, data_dir)
    b, r, u = inputs.cleaned(spark, data_dir)
    members = categories.category_members(features.scoring_base(b, r, u))
    # The scores feed both the per-category bounds and the ranking: store them
    # once in the shared folder instead of scoring twice.
    scored = materialize(
        model.transform(features.scoring_features_by_category(members))
        .select("category", "business_id", "stars", "review_count", "prediction")
    )
    rescaled = ranking.rescale_scores(scored, "prediction", by=["category"])
    order = ranking.ranking_order("trendiness_score", "stars", "review_count")
    best = ranking.top_k_per_group(rescaled, "category", k, order)
    return ranking.lookup_names(best, inputs.raw(spark, data_dir, "businesses")).select(
        "category", "rank", "business_id", "name", "stars", F.col("review_count").cast("long"), "trendiness_score"
    )


# ---------------------------------------------------------------- text models


def _clean_reviews(spark, data_dir):
    return inputs.reviews(spark, data_dir)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent review terms with counts, document frequency and idf."""
    return text_model.vocabulary(_clean_reviews(spark, data_dir))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse TF-IDF rows (review_id, term, weight) of every cleaned review."""
    docs = _clean_reviews(spark, data_dir)
    vocab = text_model.vocabulary(docs)
    return text_model.document_weights(docs, vocab, ["review_id"])


def tfidf_top_terms_per_business(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five terms with the largest summed TF-IDF weight in each business's reviews."""
    docs = _clean_reviews(spark, data_dir)
    vocab = text_model.vocabulary(docs)
    weights = text_model.document_weights(docs, vocab, ["business_id"])
    totals = weights.groupBy("business_id", "term").agg(F.sum("weight").alias("total_weight"))
    # Sums that differ only by floating-point summation order count as ties.
    order = [F.round("total_weight", 9).desc(), F.col("term").asc()]
    return ranking.top_k_per_group(totals, "business_id", k, order, rank_col="term_rank").select(
        "business_id", "term_rank", "term", "total_weight"
    )


def _fit_sentiment(docs: DataFrame) -> PipelineModel:
    vocab_rows = [r.asDict() for r in text_model.vocabulary(docs).collect()]
    return text_model.fit_sentiment_model(docs, vocab_rows)


def saved_sentiment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored sentiment forest with its vocabulary (fitted and stored first if missing)."""
    return stored_model(spark, data_dir, "review_sentiment", lambda: _fit_sentiment(_clean_reviews(spark, data_dir)))


def train_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the TF-IDF random forest; returns each cleaned review's predicted class."""
    model = store_model(spark, data_dir, "review_sentiment", _fit_sentiment(_clean_reviews(spark, data_dir)))
    return text_model.predict_stars(model, _clean_reviews(spark, data_dir), ["review_id", "stars"])


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star class of every tip with text, by the stored review sentiment model."""
    model = saved_sentiment_model(spark, data_dir)
    tips = inputs.raw(spark, data_dir, "tips").filter(F.col("text").isNotNull())
    return text_model.predict_stars(model, tips, ["user_id", "business_id", "text"])


def evaluate_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sentiment model classes later reviews that it has not seen, per star value and predicted class.

    Held out are the reviews of the last full year (the one before the newest
    review's) and later; vocabulary, term weights and forest come from the
    reviews before.  Without earlier reviews there is no model and no row.
    """
    docs = _clean_reviews(spark, data_dir).withColumn("year", F.year(parse_time_strict("date")))
    newest = docs.agg(F.max("year")).first()[0]
    earlier, later = docs.filter(F.col("year") < F.lit(newest) - 1), docs.filter(F.col("year") >= F.lit(newest) - 1)
    if earlier.isEmpty():
        return spark.createDataFrame([], "stars double, predicted_stars double, n long, n_actual long")
    scored = text_model.predict_stars(_fit_sentiment(earlier), later, ["stars"])
    return text_model.confusion(scored, earlier)


# ---------------------------------------------------------------- recommendations


def recommend_businesses(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, k: int = 10) -> DataFrame:
    """For every reviewer, the ``k`` businesses of a category they would probably rate highest and have not rated yet.

    The model learns from all ratings, those of other categories included.
    """
    ratings = materialize(recommend.mean_ratings(inputs.reviews(spark, data_dir)))
    members = cleaning.filter_category(inputs.business(spark, data_dir), category)
    return recommend.recommend(recommend.fit_recommender(ratings), ratings, members, k)


# ---------------------------------------------------------------- clusters and regressions


def saved_user_clusters(spark: SparkSession, data_dir: str) -> PipelineModel:
    return stored_model(spark, data_dir, "user_clusters", lambda: clustering.fit_user_clusters(inputs.users(spark, data_dir)))


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores three k-means user clusters; returns every user's cluster."""
    model = store_model(spark, data_dir, "user_clusters", clustering.fit_user_clusters(inputs.users(spark, data_dir)))
    return clustering.assign_clusters(model, inputs.users(spark, data_dir))


def user_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre of each user cluster."""
    return clustering.cluster_profiles(saved_user_clusters(spark, data_dir), inputs.users(spark, data_dir))


def business_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of declared stars on declared review count."""
    _, summary = regression.business_rating_regression(inputs.business(spark, data_dir))
    return summary


def checkin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of each check-in record's count on itself."""
    counts = cleaning.checkin_counts(inputs.raw(spark, data_dir, "checkins"))
    _, summary = regression.checkin_regression(counts)
    return summary
__all__ = [n for n in dir() if not n.startswith("_")]
