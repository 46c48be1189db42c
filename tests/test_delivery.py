"""The daily update against plain Python over the same rows; repeated, stopped and following deliveries."""

import json
from collections import defaultdict

import pytest

from reviewlens.plans import delivery
from tests.compare import assert_same_rows


def _snapshot(spark, data_dir):
    return {name: table.toPandas() for name, table in delivery.stored_tables(spark, data_dir).items()}


def _rating(rows):
    weights = [max(len(text), 1) for _, text in rows]
    return sum(stars * w for (stars, _), w in zip(rows, weights, strict=True)) / sum(weights) if rows else None


def _expected(before, lines):
    """Changes by business, from the stored reviews and the accepted lines of each source."""
    columns = ["review_id", "user_id", "business_id", "stars", "text", "date"]
    latest = lines["review"].dropna(subset=columns).sort_values("line_no").groupby("review_id").tail(1)
    old, new = defaultdict(list), defaultdict(list)
    touched = set(latest.business_id)
    replaced = set(latest.review_id)
    for r in before.itertuples():
        old[r.business_id].append((r.stars, r.text))
        if r.review_id in replaced:
            touched.add(r.business_id)
        else:
            new[r.business_id].append((r.stars, r.text))
    for r in latest.itertuples():
        new[r.business_id].append((r.stars, r.text))
    checkins, tips = defaultdict(int), defaultdict(int)
    for r in lines["checkin"].dropna(subset=["business_id"]).itertuples():
        checkins[r.business_id] += len(r.date.split(",")) if r.date is not None else 0
    for r in lines["tip"].dropna(subset=["business_id", "user_id"]).itertuples():
        tips[r.business_id] += 1
    return {
        b: (len(old[b]), len(new[b]), _rating(old[b]), _rating(new[b]), checkins[b], tips[b])
        for b in touched | set(checkins) | set(tips)
    }


def _line(number, source, **fields):
    return number, source, json.dumps(fields)


@pytest.fixture
def small(spark, tmp_path):
    """Made-up stored tables: two reviews of shop ``a``, one of ``b``."""
    tables = {
        "businesses": ([("a", "A", 4.0, None, 2, 1), ("b", "B", 3.0, "Bars", 1, 2)], "business_id string, name string, stars double, categories string, review_count long, line_no long"),
        "reviews": ([("r1", "u", "a", 5.0, "aa", "d"), ("r2", "u", "a", 1.0, "bb", "d"), ("r3", "u", "b", 3.0, "c", "d")], "review_id string, user_id string, business_id string, stars double, text string, date string"),
        "users": ([("u", 3, 3.0, 0)], "user_id string, review_count long, average_stars double, fans long"),
        "checkins": ([("a", "t")], "business_id string, date string"),
        "tips": ([("u", "a", "tip", "d", 0)], "user_id string, business_id string, text string, date string, compliment_count long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


FEED = "line_no long, source string, line string"
REVIEW = {"user_id": "u", "stars": 2.0, "text": "dd", "date": "e"}


def test_a_moved_review_touches_both_businesses_and_later_deliveries_build_on_it(spark, small):
    first = spark.createDataFrame([_line(1, "review", review_id="r2", business_id="b", **REVIEW), _line(2, "checkin", business_id="c", date=None), (3, "tip", "{")], FEED)
    found = {r[0]: tuple(r)[1:] for r in delivery.apply_feed(spark, small, first).collect()}
    assert found == {"a": (2, 1, 3.0, 5.0, 0, 0), "b": (1, 2, 3.0, pytest.approx(7 / 3), 0, 0), "c": (0, 0, None, None, 0, 0)}
    second = spark.createDataFrame([_line(1, "review", review_id="r1", business_id="b", **REVIEW), _line(2, "business", business_id="b", name="New")], FEED)
    found = {r[0]: tuple(r)[1:3] for r in delivery.apply_feed(spark, small, second).collect()}
    assert found == {"a": (1, 0), "b": (2, 3)}
    tables = _snapshot(spark, small)
    assert sorted(tables["business"].name) == ["A", "New"] and len(tables["checkins"]) == 2
    # The first delivery again: its report is kept, and the second one's changes stay.
    assert {r[0] for r in delivery.apply_feed(spark, small, first).collect()} == {"a", "b", "c"}
    assert set(_snapshot(spark, small)["reviews"].business_id) == {"b"}


def test_a_stopped_run_changes_nothing_and_goes_on_where_it_stopped(spark, small, monkeypatch):
    feed = spark.createDataFrame([_line(1, "review", review_id="r9", business_id="a", **REVIEW), _line(2, "tip", user_id="u", business_id="a")], FEED)
    do, done = delivery.Ledger.do, []

    def stopping(self, run, step, write):
        if step == "users" and not done.count("users"):
            done.append("users")
            write(f"{small}/half-written")
            raise OSError("stopped")
        return do(self, run, step, lambda path: (done.append(step), write(path)))

    monkeypatch.setattr(delivery.Ledger, "do", stopping)
    before = _snapshot(spark, small)
    with pytest.raises(OSError, match="stopped"):
        delivery.apply_feed(spark, small, feed)
    for name, table in _snapshot(spark, small).items():
        assert_same_rows(table, before[name])
    report = delivery.apply_feed(spark, small, feed).collect()
    assert [tuple(r) for r in report] == [("a", 2, 3, 3.0, pytest.approx(8 / 3), 0, 1)]
    assert sorted(done) == sorted(["parsed", "quarantine", "business", "reviews", "users", "users", "checkins", "tips", "report", "applied"])
    assert len(_snapshot(spark, small)["reviews"]) == 4
