"""Reports over six made-up reviews, with every value worked out by hand."""

import pytest

from reviewlens.plans import insights, reports

TABLES = {
    "businesses": (
        "business_id string, name string, city string, state string, stars double, categories string, review_count long, line_no long",
        [("a", "Alpha", "X", "AZ", 3.0, "Bars", 2, 1), ("b", "Beta", "X", "AZ", 4.0, "Bars, Food", 3, 2),
         ("c", "Gamma", "Y", "AZ", 2.0, "Food", 1, 3), ("d", "Delta", "Y", "AZ", 5.0, "Bars", 0, 4)],
    ),
    "users": (
        "user_id string, review_count long, average_stars double, fans long, elite string",
        [("u1", 2, 4.0, 0, "2019"), ("u2", 2, 3.0, 0, ""), ("u3", 2, 2.0, 0, None)],
    ),
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, text string, date string",
        [("r1", "u1", "a", 5.0, "nice", "2019-03-01 00:00:00"), ("r2", "u2", "a", 1.0, "cold soup", "2020-06-01 00:00:00"),
         ("r3", "u1", "b", 4.0, "nice soup", "2019-05-01 00:00:00"), ("r4", "u2", "b", 2.0, "cold", "2020-07-01 00:00:00"),
         ("r5", "u3", "b", 5.0, "nice", "2020-08-01 00:00:00"), ("r6", "u3", "c", 3.0, "soup", "2021-01-01 00:00:00")],
    ),
    "tips": ("business_id string, user_id string, text string, date string", [("a", "u1", "go", "2020-12-20 00:00:00")]),
    "checkins": (
        "business_id string, date string", [("b", "2020-12-01 10:00:00, 2020-12-08 10:30:00, 2020-09-02 11:00:00")],
    ),
}

EXPECTED = {
    reports.business_rating_momentum: [
        ("a", 2, 1, 29 / 13, 1.0, -16 / 13), ("b", 3, 2, 64 / 17, 3.5, 3.5 - 64 / 17), ("c", 1, 1, 3.0, 3.0, 0.0),
    ],
    reports.elite_reviewer_share: [("a", 2, 1, 0.5), ("b", 3, 1, 1 / 3), ("c", 1, 0, 0.0)],
    insights.category_trend_ranking: [(1, "food", 1, 4.0, 2, 3.5, -0.5), (2, "bars", 2, 4.5, 3, 8 / 3, -1.833333)],
    insights.trending_businesses: [
        (1, "a", "Alpha", 0, 1, 0, 0, 1), (2, "c", "Gamma", 1, 0, 0, 0, 1), (3, "b", "Beta", 0, 0, 2, 2, 0),
    ],
    insights.checkin_busy_hours: [("b", 2, 10, 2, 2 / 3, 1), ("b", 3, 11, 1, 1 / 3, 2)],
    insights.reviewer_adjusted_rating: [("a", 2, 3.0, 2.5), ("b", 3, 11 / 3, 11 / 3), ("c", 1, 3.0, 4.0)],
    insights.complaint_terms: [
        ("bars", 1, "cold", 1.0, 0.0, 1.0), ("bars", 2, "soup", 0.5, 1 / 3, 0.166667), ("food", 1, "cold", 1.0, 0.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, small_dir, report):
    found = sorted(tuple(r) for r in report(spark, small_dir).collect())
    assert found == [pytest.approx(row) for row in sorted(EXPECTED[report])]


def test_best_bars_of_each_city(spark, small_dir):
    found = sorted(tuple(r) for r in reports.rank_category_by_city(spark, small_dir, "bars").collect())
    want = [("X", "AZ", 1, "b", 2, "Beta", 64 / 17), ("X", "AZ", 2, "a", 1, "Alpha", 29 / 13), ("Y", "AZ", 1, "d", 4, "Delta", 1.0)]
    assert found == [pytest.approx(row) for row in want]
