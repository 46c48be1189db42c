"""Reader rules and reports, checked on small hand-made rows."""

import re

import pytest
from pyspark.sql import functions as F

from reviewlens.__main__ import main
from reviewlens.ml.forecast import yearly_examples
from reviewlens.operators import cleaning, ranking
from reviewlens.plans import insights, modeling
from reviewlens.sources.csv import read_csv_tolerant
from tests.test_plans import plan


def test_tolerant_csv_skips_every_over_long_row(spark, tmp_path):
    lines = ["a,b,c", "1,x,y", "2,x,y,", "3,x,y,,z", "4,x", '5,"x, ""q"", x",y', '6,"two\nlines",y', "7,x,y,z"]
    (tmp_path / "rows.csv").write_text("\n".join(lines) + "\n")
    schema = spark.createDataFrame([], "a int, b string, c string").schema
    rows = {tuple(r) for r in read_csv_tolerant(spark, str(tmp_path / "rows.csv"), schema).collect()}
    assert rows == {(1, "x", "y"), (4, "x", None), (5, 'x, "q", x', "y"), (6, "two\nlines", "y")}
    again = read_csv_tolerant(spark, str(tmp_path / "rows.csv"), schema)
    assert again.count() == 4
    assert sorted(r["b"] for r in again.select("b").collect()) == sorted(r[1] for r in rows)


def test_literal_category_search(spark):
    rows = spark.createDataFrame([("Bars (Wine+Beer)",), ("Bars",), (None,)], "categories string")
    assert cleaning.filter_category(rows, " (wine+beer) ", literal=True).count() == 1


def test_weights_need_no_shuffle_once_the_vocabulary_is_known(spark, sf0001):
    assert not re.search(r"\) Exchange", plan(modeling.review_tfidf(spark, sf0001)))


def test_numbering_spans_partitions(spark):
    rows = spark.range(0, 1000, 1, 7).select((F.col("id") * 37 % 1000).alias("x"))
    got = ranking.numbered(rows, [F.desc("x")]).collect()
    assert sorted((r["rank"], r["x"]) for r in got) == [(i + 1, 999 - i) for i in range(1000)]


def test_forecast_examples_use_earlier_years_only(spark):
    rows = [("a", "u", 1.0, "xx", "2018"), ("a", "u", 5.0, "xxxx", "2018"), ("a", "u", 4.0, "x", "2019"), ("b", "u", 3.0, "", "2020")]
    reviews = spark.createDataFrame(rows, "business_id string, user_id string, stars double, text string, y string")
    found = yearly_examples(reviews.withColumn("date", F.concat("y", F.lit("-05-01 10:00:00")))).collect()
    assert [(r["business_id"], r["age"], r["label"], r["past_reviews"]) for r in found] == [("a", 0, 4.0, 2)]
    assert found[0]["past_rating"] == pytest.approx(22 / 6)
    assert found[0]["past_spread"] == pytest.approx(8**0.5)
    assert found[0]["past_text_length"] == 3.0


def test_forecast_covers_the_last_full_year(spark, sf001):
    rows = insights.forecast_business_rating(spark, sf001).toPandas()
    assert len(rows) and rows["business_id"].is_unique and rows["predicted_stars"].between(0, 6).all()
    features = rows.groupby(["past_reviews", "past_rating"])["predicted_stars"]
    assert features.count().sum() == len(rows)


def test_command_line_refuses_options_a_job_does_not_take(capsys):
    with pytest.raises(SystemExit):
        main(["weighted_rating", "somewhere", "--reuse"])
    assert "does not take reuse" in capsys.readouterr().err
