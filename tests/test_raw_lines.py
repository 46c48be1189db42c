"""From raw lines to a ranking: laws of the result, reuse of stored tables, and absent fields."""

import functools
import json

import pytest

from reviewlens.ml import meta_model
from reviewlens.plans import ingest, modeling


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(meta_model, "fit_meta_model", functools.partial(meta_model.fit_meta_model, trees=5))


def _delivery(spark, folder, businesses):
    """Made-up lines: businesses with a name and categories, one review and one user."""
    lines = [("business", {"business_id": f"b{i}", "name": n, "stars": 3.0 + i % 3, "review_count": i, "categories": c}) for i, (n, c) in enumerate(businesses)]
    lines.append(("review", {"review_id": "r", "user_id": "u", "business_id": "b1", "stars": 4.0, "text": "fine", "date": "2020-01-01 00:00:00"}))
    lines.append(("user", {"user_id": "u", "review_count": 1, "average_stars": 4.0, "fans": 0}))
    rows = [(i, source, json.dumps(fields)) for i, (source, fields) in enumerate(lines)] + [(99, "user", "{broken")]
    spark.createDataFrame(rows, "line_no long, source string, line string").write.parquet(f"{folder}/feed_lines.parquet")
    return str(folder)


def test_category_is_plain_text_and_stored_tables_can_serve_again(spark, tmp_path, few_trees):
    made = [("A", "Tapas+Bars (late)"), ("B", "TAPAS+BARS"), ("C", "Tapas Bars"), ("D", None)]
    folder = _delivery(spark, tmp_path, made)
    with pytest.raises(FileNotFoundError):
        modeling.rank_from_raw_lines(spark, folder, reuse=True)
    first = modeling.rank_from_raw_lines(spark, folder, category=" tapas+bars ").collect()
    assert {r["name"] for r in first} == {"A", "B"}
    again = modeling.rank_from_raw_lines(spark, folder, category="(LATE)", reuse=True).collect()
    assert [(r["name"], r["trendiness_score"]) for r in again] == [("A", None)]
    assert modeling.rank_from_raw_lines(spark, folder, category="none", reuse=True).collect() == []


def test_a_field_that_occurs_in_no_line_fails_the_run(spark, tmp_path):
    lines = [(1, "business", '{"business_id": "b", "name": "A", "stars": 4.0, "review_count": 1}')]
    spark.createDataFrame(lines, "line_no long, source string, line string").write.parquet(f"{tmp_path}/feed_lines.parquet")
    with pytest.raises(KeyError, match="categories"):
        modeling.rank_from_raw_lines(spark, str(tmp_path))
    (tmp_path / "business.json").write_text(lines[0][2] + "\n")
    with pytest.raises(KeyError, match="categories"):
        ingest.load_raw(spark, str(tmp_path), "jsonl", f"{tmp_path}/quarantine")
