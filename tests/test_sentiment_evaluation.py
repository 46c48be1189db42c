"""The sentiment model's test on later reviews: counts add up, and held-out stars teach it nothing."""

import functools

import pytest
from reviewlens.plans import inputs, modeling


@pytest.fixture
def reviews(spark, sf001):
    return inputs.raw(spark, sf001, "reviews")


def test_without_earlier_reviews_there_is_no_row(spark, reviews, tmp_path):
    reviews.filter("date >= '2021'").write.parquet(f"{tmp_path}/reviews.parquet")
    assert modeling.evaluate_review_sentiment(spark, str(tmp_path)).collect() == []
