"""The daily update: one raw delivery applied to all five stored tables, once.

The stored tables start as the cleaned exports.  A delivery writes new copies
of businesses, reviews and users and adds its check-ins and tips; all of it
becomes current at once, with the last entry in the ledger.  A delivery is known
by its lines, so bringing it again changes nothing and gives the same report.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import aggregates, cleaning, upsert
from reviewlens.plans import ingest, inputs
from reviewlens.schemas import RAW_FIELDS
from reviewlens.sources import jsonl
from reviewlens.sources.ledger import Ledger
from reviewlens.workspace import job_dir

REPORT = (
    "business_id string, reviews_before long, reviews_after long, rating_before double, rating_after double, "
    "checkins_added long, tips_added long"
)
_APPLIED = "applied"


def _ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger(spark, job_dir(spark, data_dir, "deliveries"))


def _identity(feed: DataFrame) -> str:
    """A name for a delivery that depends on its lines alone."""
    line = F.xxhash64("line_no", "source", "line").cast("decimal(38,0)")
    return hashlib.sha1(repr(feed.agg(F.count(F.lit(1)), F.sum(line)).first()[:]).encode()).hexdigest()[:16]


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The current business, reviews, users, checkins and tips, with every applied delivery."""
    ledger = _ledger(spark, data_dir)
    tables = dict(zip(("business", "reviews", "users"), inputs.cleaned(spark, data_dir), strict=True))
    last = ledger.latest(_APPLIED)
    if last is not None:
        tables = {name: spark.read.parquet(ledger.finished(last["run"], name)) for name in tables}
    for name, source in (("checkins", "checkin"), ("tips", "tip")):
        columns = RAW_FIELDS[source].fieldNames()
        added = ledger.outputs(name, _APPLIED)
        tables[name] = inputs.raw(spark, data_dir, name).select(*columns)
        if added:
            tables[name] = tables[name].unionByName(spark.read.schema(RAW_FIELDS[source]).parquet(*added))
    return tables


def changes_by_business(stored_reviews: DataFrame, new_reviews: DataFrame, checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """What a delivery changes, per business that loses or gains a review, a check-in record or a tip.

    ``new_reviews`` has one row per delivered review id, which replaces all
    stored rows of that id.  The stored reviews are read and grouped once, for
    the figures before and after.
    """
    ids = new_reviews.select("review_id", F.lit(True).alias("delivered"))
    columns = ["business_id", "stars", "text"]
    rows = (
        stored_reviews.join(ids, "review_id", "left")
        .select(*columns, F.lit(True).alias("before"), F.col("delivered").isNull().alias("after"))
        .union(new_reviews.select(*columns, F.lit(False), F.lit(True)))
    )
    reviews = rows.groupBy("business_id").agg(
        F.count_if("before").alias("reviews_before"),
        F.count_if("after").alias("reviews_after"),
        aggregates.weighted_rating_of("before").alias("rating_before"),
        aggregates.weighted_rating_of("after").alias("rating_after"),
        F.count_if(F.col("before") != F.col("after")).alias("moved"),
    )
    added_checkins = checkins.groupBy("business_id").agg(
        F.coalesce(F.sum(cleaning.checkin_count()), F.lit(0)).alias("checkins_added")
    )
    added_tips = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips_added"))
    added = added_checkins.join(added_tips, "business_id", "full")
    touched = reviews.join(added, "business_id", "full").filter(
        (F.col("moved") > 0) | F.col("checkins_added").isNotNull() | F.col("tips_added").isNotNull()
    )
    counts = ("reviews_before", "reviews_after", "checkins_added", "tips_added")
    return touched.na.fill(0, list(counts)).select(*(part.split()[0] for part in REPORT.split(", ")))


def apply_feed(spark: SparkSession, data_dir: str, feed: DataFrame) -> DataFrame:
    """Applies the raw lines of ``feed`` to the stored tables of ``data_dir``; returns the changes by business.

    A run that stopped goes on after its last finished step, unless another
    delivery was applied in between: then it starts again from the new tables.
    Deliveries are applied one at a time.
    """
    ledger, delivery = _ledger(spark, data_dir), _identity(feed)
    applied = ledger.entries().filter((F.col("step") == _APPLIED) & F.col("run").startswith(delivery)).first()
    if applied is not None:
        return spark.read.schema(REPORT).parquet(ledger.finished(applied["run"], "report"))
    last = ledger.latest(_APPLIED)
    run = f"{delivery}-after-{last['run'].split('-')[0] if last else 'exports'}"
    stored = stored_tables(spark, data_dir)
    parsed = ledger.do(run, "parsed", lambda path: jsonl.store_parsed(feed, path))
    lines = spark.read.parquet(parsed)

    def incoming(source: str) -> DataFrame:
        return jsonl.accepted_rows(lines.filter(F.col("export") == source), RAW_FIELDS[source])

    new_reviews = upsert.latest_by_key(
        incoming("review").filter(cleaning.review_complete()), "review_id", ["line_no"], cleaning.REVIEW_COLUMNS
    )
    checkins = incoming("checkin").filter("business_id is not null")
    tips = incoming("tip").filter("business_id is not null and user_id is not null")
    outputs = {
        "quarantine": jsonl.rejected_lines(lines),
        # One record per id is left, which counts as older than any line to come.
        "business": ingest.merge_businesses(stored["business"], incoming("business"))
        .drop("from_feed")
        .withColumn("line_no", F.lit(0).cast("long")),
        "reviews": ingest.merge_reviews(stored["reviews"], incoming("review")),
        "users": ingest.merge_users(stored["users"], incoming("user")),
        "checkins": checkins.drop("line_no"),
        "tips": tips.drop("line_no"),
        "report": changes_by_business(stored["reviews"], new_reviews, checkins, tips),
    }
    for step, table in outputs.items():
        ledger.do(run, step, table.write.parquet)
    ledger.do(run, _APPLIED, lambda path: None)
    return spark.read.schema(REPORT).parquet(ledger.finished(run, "report"))


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the raw delivery to the five stored tables, once, and reports what changed for each business."""
    return apply_feed(spark, data_dir, inputs.raw(spark, data_dir, "feed_lines"))


__all__ = ["apply_delivery", "apply_feed", "changes_by_business", "stored_tables"]
