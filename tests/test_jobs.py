"""End-to-end jobs without reference SQL: training run, every-category ranking, stream scoring."""

import math

import pandas as pd
import pytest

from reviewlens.operators import categories, cleaning
from reviewlens.plans import ingest, inputs, modeling
from reviewlens.schemas import META_FEATURES
from reviewlens.workspace import current
from tests.compare import assert_same_rows


def test_train_from_raw_fresh_then_reuse(spark, sf001):
    fresh = ingest.train_from_raw(spark, sf001).toPandas()
    assert len(fresh) == inputs.business(spark, sf001).count()
    rmse = math.sqrt(((fresh.prediction - fresh.label) ** 2).mean())
    assert rmse <= 0.1 * fresh.label.std(ddof=0)
    stored = current(spark, sf001, "train_from_raw", "tables")
    for name in ("business", "reviews", "users"):
        assert spark.read.parquet(f"{stored}/{name}").count() > 0
    reused = ingest.train_from_raw(spark, sf001, reuse=True).toPandas()
    assert_same_rows(reused[["business_id", "line_no", "label"]], fresh[["business_id", "line_no", "label"]])
    expected = modeling.training_features(spark, sf001).select("business_id", "line_no", "label").toPandas()
    assert_same_rows(fresh[["business_id", "line_no", "label"]], expected)


def test_train_from_raw_jsonl_rejects_bad_lines(spark, tmp_path):
    # Made-up raw export lines for the test; the third line is truncated.
    (tmp_path / "business.json").write_text(
        '{"business_id": "b1", "name": "A", "stars": 4.0, "categories": "Bars", "review_count": 3}\n'
        '{"business_id": "b2", "name": "B", "stars": 2.0, "categories": null, "review_count": 1}\n'
        '{"business_id": "b3", "name": \n'
    )
    (tmp_path / "review.json").write_text(
        '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5.0, "text": "great", "date": "2020-01-01 00:00:00"}\n'
        '{"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 3.0, "text": "fine", "date": "2020-01-02 00:00:00"}\n'
        '{"review_id": "r3", "user_id": "u2", "business_id": "b2", "stars": 1.0, "text": "bad", "date": "2020-01-03 00:00:00"}\n'
    )
    (tmp_path / "user.json").write_text('{"user_id": "u1", "review_count": 2, "average_stars": 4.0, "fans": 1}\n{"user_id": "u2", "review_count": 1, "average_stars": 1.0, "fans": 0}\n')
    b, r, u = ingest.load_raw(spark, str(tmp_path), "jsonl", quarantine_dir=str(tmp_path / "quarantine"))
    assert b.count() == 2 and r.count() == 3 and u.count() == 2
    assert spark.read.parquet(str(tmp_path / "quarantine" / "business")).count() == 1


def test_rank_every_category_laws(spark, sf001):
    ranked = modeling.rank_every_category(spark, sf001).toPandas()
    members = categories.category_members(inputs.business(spark, sf001)).select("category", "business_id").distinct().toPandas()
    pairs = set(map(tuple, members.to_numpy()))
    assert all((c, b) in pairs for c, b in zip(ranked.category, ranked.business_id))
    for cat, grp in ranked.groupby("category"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1)) and len(grp) <= 10
        s = grp.trendiness_score.dropna()
        assert ((s >= 0.5 - 1e-12) & (s <= 5.0 + 1e-12)).all()
        if s.nunique() > 1:
            assert grp.trendiness_score.iloc[0] == pytest.approx(5.0)
        keys = list(zip(-grp.trendiness_score.fillna(-1e9), -grp.stars.fillna(-1e9), -grp.review_count.fillna(-1e9), grp.business_id))
        assert keys == sorted(keys)


def test_rank_category_matches_every_category_for_exact_names(spark, sf001):
    every = modeling.rank_every_category(spark, sf001).toPandas()
    b = inputs.business(spark, sf001)
    # A single-word category whose pattern search and exact-name membership pick the same records.
    for cat in ["restaurants"]:
        by_pattern = {r["line_no"] for r in cleaning.filter_category(b, cat).collect()}
        exact = {r["line_no"] for r in categories.category_members(b).filter(f"category = '{cat}'").collect()}
        if by_pattern != exact:
            continue
        one = modeling.rank_category(spark, sf001, category=cat).toPandas()
        sub = every[every.category == cat].sort_values("rank")
        assert list(one.name) == list(sub.name)
        assert list(one.trendiness_score.round(9)) == list(sub.trendiness_score.round(9))


def test_scoring_features_feed_the_saved_model(spark, sf001):
    feats = modeling._scoring(spark, sf001, "restaurants")
    assert set(META_FEATURES) <= set(feats.columns)
    scored = modeling.meta_model_predict(spark, sf001).toPandas()
    assert len(scored) == feats.count()
    assert isinstance(scored, pd.DataFrame)
