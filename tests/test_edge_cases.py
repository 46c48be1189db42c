"""Small hand-built inputs for the odd cases of each operator."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewlens.operators import aggregates, cleaning, features, ranking
from reviewlens.operators.histogram import histogram
from reviewlens.schemas import CLEAN_REVIEWS
from reviewlens.sources.csv import read_csv_strict, read_csv_tolerant, write_csv

REVIEW_DDL = "review_id string, user_id string, business_id string, stars double, text string, date string"
BUSINESS_DDL = "business_id string, name string, stars double, categories string, review_count long, line_no long"


def test_clean_business_categories(spark):
    raw = spark.createDataFrame([("a", "x", 1.0, None, 1, 1), ("b", "y", float("nan"), "", 2, 2)], BUSINESS_DDL)
    rows = {r["business_id"]: r for r in cleaning.clean_business(raw).collect()}
    assert rows["a"]["categories"] == "Unknown"
    assert rows["b"]["categories"] == ""
    assert rows["b"]["stars"] is None


def test_clean_reviews_drops_any_missing_column(spark):
    good = ("r", "u", "b", 3.0, "t", "2020-01-01 00:00:00")
    rows = [good]
    for i in range(6):
        bad = list(good)
        bad[i] = None
        rows.append(tuple(bad))
    rows.append(("r", "u", "b", float("nan"), "t", "2020-01-01 00:00:00"))
    rows.append(("r", "u", "b", 3.0, "", "2020-01-01 00:00:00"))
    raw = spark.createDataFrame(rows, REVIEW_DDL)
    assert cleaning.clean_reviews(raw).count() == 2
    reasons = sorted(r["reason"] for r in cleaning.rejected_reviews(raw).collect())
    assert reasons == sorted(["review_id", "user_id", "business_id", "stars", "text", "date", "stars"])


def test_checkin_counts(spark):
    raw = spark.createDataFrame([("a", "x, y"), ("b", ""), ("c", "x,y,"), ("d", None)], "business_id string, date string")
    got = {r["business_id"]: r["checkin_count"] for r in cleaning.checkin_counts(raw).collect()}
    assert got == {"a": 2, "b": 1, "c": 3, "d": None}


def test_clean_tips_dates(spark):
    ok = spark.createDataFrame([("a", "t", None), ("b", "t", "2020-02-03 04:05:06")], "business_id string, text string, date string")
    got = {r["business_id"]: r["date"] for r in cleaning.clean_tips(ok).collect()}
    assert got == {"a": None, "b": dt.datetime(2020, 2, 3, 4, 5, 6)}
    bad = spark.createDataFrame([("c", "t", "x")], "business_id string, text string, date string")
    with pytest.raises(PySparkException):
        cleaning.clean_tips(bad).collect()


def test_filter_category_unicode_and_null(spark):
    raw = spark.createDataFrame(
        [("a", "n", 1.0, "CAFÉ, Bars", 1, 1), ("b", "n", 1.0, None, 1, 2), ("c", "n", 1.0, "Barbers", 1, 3), ("d", "n", 1.0, "", 1, 4)],
        BUSINESS_DDL,
    )
    assert {r["business_id"] for r in cleaning.filter_category(raw, " café ").collect()} == {"a"}
    assert {r["business_id"] for r in cleaning.filter_category(raw, "bar").collect()} == {"a", "c"}
    assert {r["business_id"] for r in cleaning.filter_category(raw, "").collect()} == {"a", "c", "d"}
    clean = cleaning.clean_business(raw)
    assert {r["business_id"] for r in cleaning.filter_category(clean, "unknown").collect()} == {"b"}


def test_require_columns(spark):
    df = spark.createDataFrame([("a", 1.0)], "categories string, stars double")
    with pytest.raises(KeyError, match="review_count"):
        cleaning.require_columns(df)


def test_weighted_rating_null_stars_keep_weight(spark):
    raw = spark.createDataFrame([("r1", "u", "b", 4.0, "ab", "d"), ("r2", "u", "b", None, "cd", "d"), ("r3", "u", "c", None, None, "d")], REVIEW_DDL)
    got = {r["business_id"]: r["weighted_rating"] for r in aggregates.weighted_rating(raw).collect()}
    assert got == {"b": 2.0, "c": 0.0}


def test_review_stats_variants(spark):
    raw = spark.createDataFrame([("r1", "u", "b", 4.0, "abcd", "d"), ("r2", "u", "b", 2.0, None, "d")], REVIEW_DDL)
    train = aggregates.review_stats(raw).first()
    score = aggregates.review_stats(raw, null_text_as_zero=True).first()
    assert train["review_text_avg_length"] == 4.0
    assert score["review_text_avg_length"] == 2.0
    one = aggregates.review_stats(raw.limit(1)).first()
    assert one["std_dev_of_ratings"] is None


def test_text_length_counts_code_points(spark):
    # An emoji, an accented letter and a CJK character each count as one.
    raw = spark.createDataFrame([("r1", "u", "b", 5.0, "a😀é好", "d")], REVIEW_DDL)
    assert aggregates.review_weights(raw).first()["weight"] == 4


def test_histogram_bins(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (3.0,), (5.0,), (None,), (float("nan"),)], "stars double")
    rows = histogram(df, "stars", 5).collect()
    assert [r["n"] for r in rows] == [2, 0, 1, 0, 1]
    assert rows[0]["lo"] == 1.0 and rows[-1]["hi"] == pytest.approx(5.0)
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "stars double"), "stars", 5).collect()
    assert const[0]["lo"] == 1.5 and const[-1]["hi"] == pytest.approx(2.5) and sum(r["n"] for r in const) == 2
    empty = histogram(spark.createDataFrame([(None,)], "stars double"), "stars", 5)
    assert empty.count() == 0


def test_enrich_ignores_unknown_businesses(spark):
    b = cleaning.clean_business(spark.createDataFrame([("a", "n", 3.0, "x", 1, 1)], BUSINESS_DDL))
    r = spark.createDataFrame([("r1", "u", "zz", 5.0, "t", "d"), ("r2", "u", "a", 2.0, "tt", "d")], REVIEW_DDL)
    rows = features.enrich_business(b, r).collect()
    assert len(rows) == 1 and rows[0]["weighted_rating"] == 2.0


def test_lookup_names_latest_record(spark):
    raw = spark.createDataFrame([("a", "old", 1.0, "x", 1, 1), ("a", None, 1.0, "x", 1, 5), ("b", "bee", 1.0, "x", 1, 2)], BUSINESS_DDL)
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "business_id string, k long")
    got = {r["business_id"]: r["name"] for r in ranking.lookup_names(table, raw).collect()}
    assert got == {"a": None, "b": "bee", "c": None}


def test_relative_features_zero_counts(spark):
    raw = spark.createDataFrame([("a", "n", 3.0, "x", 0, 1), ("b", "n", 4.0, "x", 0, 2)], BUSINESS_DDL)
    rows = features.business_relative_features(cleaning.clean_business(raw)).collect()
    assert all(r["normalized_review_count"] == 0.0 and r["rating_review_interaction"] == 0.0 for r in rows)


def test_rescale_scores(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "p double")
    assert sorted(r["trendiness_score"] for r in ranking.rescale_scores(df, "p").collect()) == [0.5, 2.75, 5.0]
    same = spark.createDataFrame([(1.0,), (1.0,)], "p double")
    assert all(r["trendiness_score"] is None for r in ranking.rescale_scores(same, "p").collect())


def test_top_k_full_ties_by_id(spark):
    df = spark.createDataFrame([("c", 1.0, 1.0, 1), ("a", 1.0, 1.0, 1), ("b", 1.0, 1.0, 1)], "business_id string, s double, stars double, review_count long")
    order = ranking.ranking_order("s", "stars", "review_count")
    assert [r["business_id"] for r in ranking.top_k(df, 2, order).collect()] == ["a", "b"]


def test_csv_round_trips(spark):
    # Made-up review texts with quotes, commas, line breaks, outer spaces and null-like words.
    texts = ['say "hi", ok', "two\nlines", "  padded  ", "", "NA", "None", "null", "nan", "tab\there", "   "]
    rows = [(f"r{i}", "u", "b", 1.0 + i % 5, t, "2020-01-01 00:00:00") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, REVIEW_DDL)
    path = tempfile.mkdtemp(prefix="run-") + "/reviews"
    write_csv(df, path)
    back = {r["review_id"]: r["text"] for r in read_csv_tolerant(spark, path, CLEAN_REVIEWS).collect()}
    for rid, _, _, _, text, _ in rows:
        assert back[rid] == (None if text == "" else text)
    strict = read_csv_strict(spark, path, CLEAN_REVIEWS)
    assert strict.count() == len(rows)
    with pytest.raises(Exception):
        read_csv_strict(spark, path + "_missing", CLEAN_REVIEWS).collect()


def test_csv_tolerant_skips_long_rows_and_pads_short(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(folder + "/part.csv", "w", encoding="utf-8") as f:
        f.write("review_id,user_id,business_id,stars,text,date\n")
        f.write('r1,u,b,1.0,"fine",2020-01-01 00:00:00\n')
        f.write('r2,u,b,1.0,"too",2020-01-01 00:00:00,extra\n')
        f.write("r3,u,b\n")
    rows = {r["review_id"]: r for r in read_csv_tolerant(spark, folder, CLEAN_REVIEWS).collect()}
    assert set(rows) == {"r1", "r3"}
    assert rows["r3"]["stars"] is None and rows["r3"]["text"] is None
    with pytest.raises(Exception):
        read_csv_strict(spark, folder, CLEAN_REVIEWS).collect()


def test_empty_category_ranks_nothing(spark):
    raw = spark.createDataFrame([("a", "n", 3.0, "Gyms", 1, 1)], BUSINESS_DDL)
    cat = cleaning.filter_category(cleaning.clean_business(raw), "nothing-matches")
    scored = ranking.rescale_scores(cat.withColumn("p", F.lit(1.0)), "p")
    assert ranking.top_k(scored, 10, ranking.ranking_order("trendiness_score")).count() == 0


def test_category_names_normalised(spark):
    from reviewlens.functions import category_names

    df = spark.createDataFrame([(" Bars ,bars,Cafés & Pâtisseries,, ,Pizza,",)], "c string")
    assert df.select(category_names("c")).first()[0] == ["bars", "cafés & pâtisseries", "pizza"]


def test_command_line_lists_jobs(capsys):
    from reviewlens.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "rank_category" in listed and "saved_meta_model" not in listed
