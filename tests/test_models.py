"""Properties of the fitted models (trees and clusters cannot be compared value for value)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.ml import clustering
from reviewlens.plans import modeling
from reviewlens.schemas import META_FEATURES


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.train_meta_model(spark, sf001).toPandas()


def test_meta_model_fits_the_label(trained):
    std = trained["label"].std(ddof=0)
    rmse = math.sqrt(((trained["prediction"] - trained["label"]) ** 2).mean())
    assert rmse <= 0.1 * std
    lo, hi = trained["label"].min() - 0.5, trained["label"].max() + 0.5
    assert trained["prediction"].between(lo, hi).all()


def test_equal_features_equal_predictions(spark, sf001):
    scored = modeling.meta_model_predict(spark, sf001).toPandas()
    feats = modeling._scoring(spark, sf001, "restaurants").toPandas()
    merged = scored.merge(feats, on=["business_id", "line_no"])
    grouped = merged.groupby(META_FEATURES)["prediction"].nunique()
    assert (grouped == 1).all()
    again = modeling.meta_model_predict(spark, sf001).toPandas()
    assert sorted(scored["prediction"]) == sorted(again["prediction"])


def test_model_roundtrip_scores_identically(spark, sf001):
    df = modeling.model_roundtrip(spark, sf001).toPandas()
    assert len(df) > 0
    assert (df["prediction_saved"] == df["prediction_loaded"]).all()


def test_importances(spark, sf001):
    imp = dict((r["feature"], r["importance"]) for r in modeling.meta_model_importances(spark, sf001).collect())
    assert list(imp) == META_FEATURES
    assert all(v >= 0 for v in imp.values())
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert imp["average_business_rating"] + imp["rating_deviation"] >= 0.5
    assert imp["user_review_count"] == 0.0 and imp["user_average_rating"] == 0.0


def test_training_error_row(spark, sf001):
    row = modeling.meta_model_training_error(spark, sf001).first()
    assert row["baseline_rmse"] == pytest.approx(row["label_stddev"])
    assert row["rmse"] < row["baseline_rmse"] and row["rmse"] <= 0.1 * row["label_stddev"]


def test_rank_category_laws(spark, sf001):
    ranked = modeling.rank_category(spark, sf001).collect()
    assert 0 < len(ranked) <= 10
    scores = [r["trendiness_score"] for r in ranked]
    assert all(0.5 <= s <= 5.0 for s in scores if s is not None)
    assert scores[0] == pytest.approx(5.0)
    keys = [(-(r["trendiness_score"] or -1e9), -(r["stars"] or -1e9), -(r["review_count"] or -1e9)) for r in ranked]
    assert keys == sorted(keys)
    assert modeling.rank_category(spark, sf001, category="no-such-category").count() == 0


def test_user_clusters_laws(spark, sf001):
    users = modeling.user_clusters(spark, sf001)
    profiles = modeling.user_cluster_profiles(spark, sf001).toPandas()
    assert list(profiles["cluster"]) == [0, 1, 2]
    assert list(profiles["centre_review_count"]) == sorted(profiles["centre_review_count"])
    pts = (
        users.join(spark.read.parquet(f"{sf001}/users.parquet"), "user_id")
        .filter(F.col("cluster").isNotNull())
        .select("cluster", *[F.col(c).cast("double") for c in clustering.FEATURES])
        .toPandas()
    )
    assert profiles["n_users"].sum() == len(pts)
    centres = profiles[["centre_review_count", "centre_average_stars", "centre_fans"]].to_numpy()
    x = pts[clustering.FEATURES].to_numpy()
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(x)), pts["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-9).all()


def test_sentiment_on_reviews_beats_majority(spark, sf001):
    pred = modeling.train_review_sentiment(spark, sf001).toPandas()
    accuracy = (pred["predicted_stars"] == pred["stars"]).mean()
    majority = pred["stars"].value_counts(normalize=True).max()
    assert accuracy >= majority + 0.1
    assert set(pred["predicted_stars"]) <= set(pred["stars"])
    tips = modeling.score_review_sentiment(spark, sf001).toPandas()
    assert set(tips["predicted_stars"]) <= set(pred["stars"])
    assert (tips.groupby("text")["predicted_stars"].nunique() == 1).all()


def test_regressions(spark, sf001):
    row = modeling.checkin_regression(spark, sf001).first()
    assert row["slope"] == pytest.approx(1.0, abs=1e-9) and abs(row["intercept"]) < 1e-6
    const = spark.createDataFrame([(3,), (3,)], "checkin_count long")
    from reviewlens.ml import regression

    _, s = regression.checkin_regression(const)
    r = s.first()
    assert r["slope"] == 0.0 and r["intercept"] == pytest.approx(3.0)
