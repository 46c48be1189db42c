"""Raw delivery parsing and upserts, checked against brute-force Python over the same rows."""

import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from reviewlens.plans import ingest
from pyspark.sql import types as T


def _one_object(line: str):
    """The parsed object if the stripped line is exactly one JSON object (no NaN, no repeated keys)."""
    s = line.strip()
    if not s:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    try:
        value = json.loads(s, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _typed(v, dt):
    if v is None:
        return None
    if isinstance(dt, T.StringType):
        return v if isinstance(v, str) else None
    if isinstance(dt, T.BooleanType):
        return v if isinstance(v, bool) else None
    if isinstance(dt, T.DoubleType):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(dt, T.LongType):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -(2**63) <= v < 2**63 else None
        if isinstance(v, float) and v.is_integer() and abs(v) < 2**63:
            return int(v)
        return None
    if isinstance(dt, T.StructType):
        return tuple(_typed(v.get(f.name), f.dataType) for f in dt.fields) if isinstance(v, dict) else None
    raise TypeError(dt)


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_acceptance_matches_python_json(spark, feed_dir):
    lines = pq.read_table(f"{feed_dir}/feed_lines.parquet").to_pandas()
    expected = sorted(int(r.line_no) for r in lines.itertuples() if _one_object(r.line) is None)
    got = sorted(r["line_no"] for r in ingest.jsonl_rejects(spark, feed_dir).collect())
    assert got == expected


def test_ingest_feed_counts_every_line(spark, feed_dir):
    counts = {r["source"]: (r["parsed_rows"], r["rejected_lines"]) for r in ingest.ingest_feed(spark, feed_dir).collect()}
    lines = pq.read_table(f"{feed_dir}/feed_lines.parquet").to_pandas()
    for source, n in lines.groupby("source").size().items():
        assert sum(counts[source]) == n
    again = {r["source"]: (r["parsed_rows"], r["rejected_lines"]) for r in ingest.ingest_feed(spark, feed_dir).collect()}
    assert again == counts


def _latest(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.sort_values("line_no").groupby(key, dropna=True).tail(1)


def test_strict_read_fails_on_malformed_business_line(spark, feed_dir):
    lines = pq.read_table(f"{feed_dir}/feed_lines.parquet").to_pandas()
    biz = lines[lines.source == "business"]
    bad = [r for r in biz.itertuples() if r.line.strip() and _one_object(r.line) is None]
    if bad:
        with pytest.raises(Exception):
            ingest.read_jsonl_strict(spark, feed_dir).collect()
    else:
        assert ingest.read_jsonl_strict(spark, feed_dir).count() == sum(1 for r in biz.itertuples() if r.line.strip())


def test_reruns_publish_new_copies_without_overwriting(spark, sf001):
    from reviewlens import workspace

    first = ingest.prepare_tables(spark, sf001).collect()
    path1 = workspace.current(spark, sf001, "prepared", "parquet")
    second = ingest.prepare_tables(spark, sf001).collect()
    path2 = workspace.current(spark, sf001, "prepared", "parquet")
    assert sorted(first) == sorted(second) and path1 != path2
    assert spark.read.parquet(f"{path1}/business").count() == spark.read.parquet(f"{path2}/business").count()
