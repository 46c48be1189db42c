"""A hand-computed example of four businesses, two users and five reviews.

b3 has no reviews and a null category list; b4 has an empty review text.
Expected values follow from the feature definitions.
"""

import math

import pytest

from reviewlens.ml import regression
from reviewlens.operators import cleaning, features

BUSINESS = [
    ("b1", "One", 4.5, "Bars, Cafes", 10, 1),
    ("b2", "Two", 3.0, "Gyms", 40, 2),
    ("b3", "Three", 2.0, None, 5, 3),
    ("b4", "Four", 4.0, "Barbers", 20, 4),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0, "superb", "2020-01-01 00:00:00"),
    ("r2", "u2", "b1", 3.0, "ok", "2020-01-02 00:00:00"),
    ("r3", "u1", "b2", 2.0, "café", "2020-01-03 00:00:00"),
    ("r4", "u2", "b4", 5.0, "", "2020-01-04 00:00:00"),
    ("r5", "u1", "b4", 1.0, "bad", "2020-01-05 00:00:00"),
]
USERS = [("u1", 10, 4.0, 1), ("u2", 30, 3.0, 5)]


@pytest.fixture(scope="module")
def tables(spark):
    b = cleaning.clean_business(spark.createDataFrame(BUSINESS, "business_id string, name string, stars double, categories string, review_count long, line_no long"))
    r = cleaning.clean_reviews(spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double, text string, date string"))
    u = cleaning.clean_users(spark.createDataFrame(USERS, "user_id string, review_count long, average_stars double, fans long"))
    return b, r, u


def _by_id(df):
    return {row["business_id"]: row.asDict() for row in df.collect()}


def test_training_features(tables):
    rows = _by_id(features.training_features(*tables))
    expected = {
        "b1": (4.5, 0.25, 2.125, 0.53125, math.sqrt(2), 4.0),
        "b2": (2.0, 1.0, -0.375, -0.375, 0.0, 4.0),
        "b3": (1.0, 0.125, -1.375, -0.171875, 0.0, 0.0),
        "b4": (2.0, 0.5, -0.375, -0.1875, math.sqrt(8), 1.5),
    }
    for bid, (rating, norm, dev, inter, sd, length) in expected.items():
        r = rows[bid]
        assert r["average_business_rating"] == pytest.approx(rating)
        assert r["label"] == pytest.approx(rating)
        assert r["normalized_review_count"] == pytest.approx(norm)
        assert r["rating_deviation"] == pytest.approx(dev)
        assert r["rating_review_interaction"] == pytest.approx(inter)
        assert r["std_dev_of_ratings"] == pytest.approx(sd)
        assert r["review_text_avg_length"] == pytest.approx(length)
        assert r["user_review_count"] == pytest.approx(20.0)
        assert r["user_average_rating"] == pytest.approx(3.5)


def test_scoring_features_for_bar(tables):
    b, r, u = tables
    base = features.scoring_base(b, r, u)
    rows = _by_id(features.scoring_features(cleaning.filter_category(base, "bar")))
    assert set(rows) == {"b1", "b4"}
    assert rows["b1"]["normalized_review_count"] == pytest.approx(0.5)
    assert rows["b1"]["rating_deviation"] == pytest.approx(1.125)
    assert rows["b1"]["rating_review_interaction"] == pytest.approx(0.5625)
    assert rows["b4"]["normalized_review_count"] == pytest.approx(1.0)
    assert rows["b4"]["rating_deviation"] == pytest.approx(0.625)
    assert rows["b4"]["rating_review_interaction"] == pytest.approx(0.625)
    assert rows["b4"]["std_dev_of_ratings"] == pytest.approx(math.sqrt(8))
    assert rows["b4"]["review_text_avg_length"] == pytest.approx(1.5)


def test_business_regression(tables):
    _, summary = regression.business_rating_regression(tables[0])
    row = summary.first()
    assert row["slope"] == pytest.approx(0.002609, abs=1e-6)
    assert row["intercept"] == pytest.approx(3.326087, abs=1e-6)
    assert row["n_rows"] == 4
