"""Market reports on small made-up rows, against plain Python."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reviewlens.ml import closure
from reviewlens.operators import bursts


def _km(a, b):
    lat, lon, to_lat, to_lon = map(math.radians, (*a, *b))
    h = math.sin((lat - to_lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((lon - to_lon) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1.0, math.sqrt(h))), 3)


def test_busiest_span_is_found_wherever_it_begins(spark):
    pick, start, week = random.Random(5), datetime(1969, 12, 20, 23, 59, 59), timedelta(days=7)
    rows = [(f"b{i % 9}", float(pick.randint(1, 5)), start + timedelta(hours=12 * pick.randint(0, 150))) for i in range(300)]
    rows.append(("alone", 4.0, start))
    want = set()
    for business in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == business]
        inside = {t: [r for r in own if t <= r[2] < t + week] for _, _, t in own}
        best = max(inside, key=lambda t: (len(inside[t]), -t.timestamp()))
        stars, other = [r[1] for r in inside[best]], [r[1] for r in own if not best <= r[2] < best + week]
        mean = sum(other) / len(other) if other else None
        want.add((business, best, len(stars), sum(stars) / len(stars), len(other), mean))
    found = bursts.busiest_spans(spark.createDataFrame(rows, "business_id string, stars double, time timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == want


def _businesses(spark, is_open):
    rest = [F.lit(3.5).alias(c) for c in closure.FEATURES[2:]]
    idle = F.when(F.col("id") % 7 > 0, F.col("id") * 37 % 1000)
    return spark.range(1200).select(
        F.col("id").cast("string").alias("business_id"), idle.alias("idle_days"), (F.col("id") * 11 % 5).alias("stars"), *rest
    ).withColumn("is_open", is_open)
