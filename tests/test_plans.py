"""Physical-plan checks: built-in expressions only, pruned scans, pushed filters, skew-safe top-k."""

import contextlib
import io

from reviewlens.plans import modeling, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_relational_jobs_use_no_python(spark, sf001):
    for job in (reports.weighted_rating, reports.enrich_business, reports.training_features, reports.business_scorecard,
                reports.all_category_rankings, reports.checkin_totals, reports.duplicate_reviews, modeling.review_tfidf):
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.weighted_rating(spark, sf001))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("useful" not in line and "review_id" not in line for line in schema_lines)


def test_cleaning_filters_reach_the_scan(spark, sf001):
    text = plan(reports.clean_reviews(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all(f"IsNotNull({c})" in pushed[0] for c in ("review_id", "user_id", "business_id", "stars", "text", "date"))


def test_reviews_aggregated_once_and_partially(spark, sf001):
    text = plan(reports.enrich_business(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "reviews.parquet" in line]
    assert len(scans) == 1
    assert "partial_sum" in text or "partial_" in text


def test_top_k_per_category_limits_before_shuffle(spark, sf001):
    text = plan(reports.all_category_rankings(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    text = plan(reports.category_top_weighted(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_relational_results_survive_repartitioning(spark, sf001):
    from reviewlens.operators import aggregates
    from reviewlens.plans import inputs

    raw = inputs.raw(spark, sf001, "reviews")
    a = sorted(tuple(r) for r in aggregates.weighted_rating(raw).collect())
    b = sorted(tuple(r) for r in aggregates.weighted_rating(raw.repartition(17)).collect())
    assert [x[0] for x in a] == [x[0] for x in b]
    assert all(abs(x[1] - y[1]) < 1e-9 for x, y in zip(a, b))


def test_one_category_jobs_group_the_reviews_of_its_businesses_only(spark, sf001):
    for job in (reports.scoring_features, reports.category_top_weighted, reports.rank_category_by_city):
        tree = plan(job(spark, sf001, category="bars")).split("\n\n")[0].splitlines()
        semi = next(i for i, line in enumerate(tree) if "LeftSemi" in line)
        assert any("HashAggregate" in line for line in tree[:semi]), job.__name__
