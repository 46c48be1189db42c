"""Ingestion jobs: raw JSON Lines deliveries, stored cleaned tables, CSV copies and upserts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.ml import meta_model
from reviewlens import workspace
from reviewlens.ml.persist import store_model
from reviewlens.operators import cleaning, features, upsert
from reviewlens.plans import inputs
from reviewlens.schemas import CLEAN_BUSINESS, CLEAN_REVIEWS, CLEAN_USERS, RAW_FIELDS, TABLE_OF_SOURCE
from reviewlens.sources import jsonl
from reviewlens.sources.csv import read_csv_strict, read_csv_tolerant, write_csv
from reviewlens.workspace import store_table

log = logging.getLogger(__name__)

SOURCES = list(RAW_FIELDS)
CLEAN_SCHEMAS = {"business": CLEAN_BUSINESS, "reviews": CLEAN_REVIEWS, "users": CLEAN_USERS}

# ---------------------------------------------------------------- raw deliveries


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw(spark, data_dir, "feed_lines")


def read_jsonl(spark: SparkSession, data_dir: str, source: str = "review") -> DataFrame:
    """Accepted lines of one source of the raw delivery, typed by that source's schema.

    Rejected lines are reported: their count is logged and they are written to
    the source's quarantine table.
    """
    accepted, rejected = jsonl.parse_source(_feed(spark, data_dir), source)
    stored = store_table(rejected, data_dir, "quarantine", f"jsonl_{source}")
    log.warning("%d %s lines rejected and quarantined", stored.count(), source)
    return accepted


def jsonl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line, of any source, that is not one valid JSON object; written as a quarantine table."""
    return store_table(jsonl.rejected_lines(jsonl.with_parsed(_feed(spark, data_dir))), data_dir, "quarantine", "jsonl_rejects")


def read_jsonl_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business lines for the name lookup; any non-blank malformed line fails the job."""
    return jsonl.strict_rows(_feed(spark, data_dir), "business", ["business_id", "name"])


def ingest_delivery(feed: DataFrame, out_dir: str) -> DataFrame:
    """Parses a raw delivery into one table per source plus a quarantine under a new ``out_dir``.

    Every line is parsed once and stored under ``parsed``, from where the six
    tables are written.  Returns (source, parsed_rows,
    rejected_lines) counted from the written tables.
    """
    spark = feed.sparkSession
    parsed = jsonl.store_parsed(feed, f"{out_dir}/parsed")
    for source in SOURCES:
        rows = jsonl.accepted_rows(parsed.filter(F.col("export") == source), RAW_FIELDS[source])
        rows.write.parquet(f"{out_dir}/{TABLE_OF_SOURCE[source]}")
    jsonl.rejected_lines(parsed).write.parquet(f"{out_dir}/quarantine")
    counts = None
    for source in SOURCES:
        n = spark.read.parquet(f"{out_dir}/{TABLE_OF_SOURCE[source]}").agg(F.count(F.lit(1)).alias("parsed_rows"))
        n = n.withColumn("source", F.lit(source))
        counts = n if counts is None else counts.unionByName(n)
    rejected = spark.read.parquet(f"{out_dir}/quarantine").groupBy("source").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (
        counts.join(rejected, "source", "left")
        .select("source", "parsed_rows", F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("long").alias("rejected_lines"))
    )


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests the raw delivery of ``data_dir`` into five parsed tables and a quarantine.

    A rerun writes a new copy and publishes it in place of the earlier one.
    """
    out = workspace.new_run_dir(spark, data_dir, "ingest")
    counts = ingest_delivery(_feed(spark, data_dir), out).collect()
    workspace.publish(spark, data_dir, "ingest", run_path=out)
    return spark.createDataFrame(counts, "source string, parsed_rows long, rejected_lines long")


# ---------------------------------------------------------------- upserts


def _incoming(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    accepted, _ = jsonl.parse_source(_feed(spark, data_dir), source)
    return accepted


def merge_businesses(stored: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Latest record per business_id, incoming lines outranking stored records."""
    incoming = cleaning.clean_business(incoming_raw)
    cols = ["business_id", "name", "stars", "categories", "review_count"]
    return upsert.upsert_latest(stored, incoming, "business_id", cols)


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivery's business lines into the cleaned business table; writes the result."""
    merged = merge_businesses(inputs.business(spark, data_dir), _incoming(spark, data_dir, "business"))
    return store_table(merged, data_dir, "merged", "business")


def merge_reviews(stored: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Every stored row of a delivered review_id replaced by its latest complete incoming row."""
    incoming = incoming_raw.filter(_complete_review())
    return upsert.replace_by_key(stored, incoming, "review_id", cleaning.REVIEW_COLUMNS)


def _complete_review():
    cond = ~F.isnan(F.col("stars"))
    for c in cleaning.REVIEW_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivery's complete review lines into the cleaned reviews; writes the result."""
    merged = merge_reviews(inputs.reviews(spark, data_dir), _incoming(spark, data_dir, "review"))
    return store_table(merged, data_dir, "merged", "reviews")


def merge_users(stored: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Latest incoming line per user_id replaces the stored user whole."""
    cols = ["user_id", "review_count", "average_stars", "fans"]
    incoming = incoming_raw.select("line_no", *cols)
    stored_rows = stored.withColumn("line_no", F.lit(0).cast("long"))
    return upsert.upsert_latest(stored_rows, incoming, "user_id", cols).drop("from_feed")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivery's user lines into the cleaned user table; writes the result."""
    merged = merge_users(inputs.users(spark, data_dir), _incoming(spark, data_dir, "user"))
    return store_table(merged, data_dir, "merged", "users")


# ---------------------------------------------------------------- stored cleaned tables


def write_cleaned(business: DataFrame, reviews: DataFrame, users: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Writes the three cleaned tables under a new ``out_dir``; returns rows written per table."""
    spark = business.sparkSession
    tables = {"business": business, "reviews": reviews, "users": users}
    counts = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        if fmt == "csv":
            write_csv(df, path)
            back = read_csv_strict(spark, path, CLEAN_SCHEMAS[name]) if name != "reviews" else read_csv_tolerant(spark, path, CLEAN_REVIEWS)
        else:
            df.write.parquet(path)
            back = spark.read.parquet(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "row_count")


def read_cleaned(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reloads stored cleaned tables; CSV businesses and users strictly, CSV reviews tolerantly."""
    if fmt == "csv":
        return (
            read_csv_strict(spark, f"{out_dir}/business", CLEAN_BUSINESS),
            read_csv_tolerant(spark, f"{out_dir}/reviews", CLEAN_REVIEWS),
            read_csv_strict(spark, f"{out_dir}/users", CLEAN_USERS),
        )
    return tuple(spark.read.schema(CLEAN_SCHEMAS[n]).parquet(f"{out_dir}/{n}") for n in ("business", "reviews", "users"))


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans businesses, reviews and users and stores them; the new copy replaces the earlier one."""
    b, r, u = inputs.cleaned(spark, data_dir)
    out = workspace.new_run_dir(spark, data_dir, "prepared", "parquet")
    counts = write_cleaned(b, r, u, out).collect()
    workspace.publish(spark, data_dir, "prepared", "parquet", run_path=out)
    return spark.createDataFrame(counts, "table_name string, row_count long")


def reload_prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse mode over CSV copies: reload the three cleaned tables and count rows and null texts.

    The CSV copies are written first from the stored exports; a missing
    stored table is an error on reload.
    """
    out = workspace.new_run_dir(spark, data_dir, "prepared", "csv")
    b, r, u = inputs.cleaned(spark, data_dir)
    write_cleaned(b, r, u, out, fmt="csv").collect()
    workspace.publish(spark, data_dir, "prepared", "csv", run_path=out)
    rb, rr, ru = read_cleaned(spark, workspace.current(spark, data_dir, "prepared", "csv"), fmt="csv")
    parts = [
        rb.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("null_text_count")).withColumn("table_name", F.lit("business")),
        rr.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.when(F.col("text").isNull(), 1).otherwise(0)).cast("long").alias("null_text_count"),
        ).withColumn("table_name", F.lit("reviews")),
        ru.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("null_text_count")).withColumn("table_name", F.lit("users")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table_name", "row_count", "null_text_count")


def csv_roundtrip_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned businesses stored as CSV with a header and reloaded strictly with the declared types."""
    path = workspace.new_run_dir(spark, data_dir, "csv", "business")
    write_csv(inputs.business(spark, data_dir), path)
    workspace.publish(spark, data_dir, "csv", "business", run_path=path)
    return read_csv_strict(spark, path, CLEAN_BUSINESS)


def csv_roundtrip_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews stored as CSV and reloaded tolerantly (multi-line text, bad rows skipped)."""
    path = workspace.new_run_dir(spark, data_dir, "csv", "reviews")
    write_csv(inputs.reviews(spark, data_dir), path)
    workspace.publish(spark, data_dir, "csv", "reviews", run_path=path)
    return read_csv_tolerant(spark, path, CLEAN_REVIEWS)


# ---------------------------------------------------------------- end-to-end training


def chosen_rows(parsed: DataFrame, source: str) -> DataFrame:
    """The accepted lines of one export, cut to the fields that cleaning keeps.

    A field that occurs in no accepted line fails the run: it was renamed or
    left out, and nulls in its place would go unnoticed.
    """
    cleaned = {"business": CLEAN_BUSINESS, "review": CLEAN_REVIEWS, "user": CLEAN_USERS}[source]
    fields = [c for c in cleaned.fieldNames() if c != "line_no"]
    return jsonl.accepted_rows(parsed, jsonl.chosen_fields(parsed, RAW_FIELDS[source], fields))


def load_raw(spark: SparkSession, data_dir: str, raw_format: str = "parquet", quarantine_dir: str | None = None):
    """Raw business, review and user records.

    ``parquet`` reads the stored exports; ``jsonl`` reads JSON Lines exports
    (``business.json``, ``review.json``, ``user.json``), rejects unparsable
    lines and writes them to ``quarantine_dir``; a needed field that occurs in
    no line fails the run.
    """
    if raw_format == "parquet":
        return tuple(inputs.raw(spark, data_dir, n) for n in ("businesses", "reviews", "users"))
    tables = []
    for source, name in (("business", "businesses"), ("review", "reviews"), ("user", "users")):
        lines = spark.read.text(f"{data_dir}/{source}.json").withColumnRenamed("value", "line")
        lines = lines.withColumn("line_no", F.monotonically_increasing_id() + 1)
        if quarantine_dir:
            parsed = jsonl.store_parsed(lines.withColumn("source", F.lit(source)), f"{quarantine_dir}/parsed/{source}")
            jsonl.rejected_lines(parsed, keep=("line_no", "line")).write.parquet(f"{quarantine_dir}/{source}")
        else:
            parsed = jsonl.with_parsed(lines)
        tables.append(chosen_rows(parsed, source))
    return tuple(tables)


def train_from_raw(spark: SparkSession, data_dir: str, reuse: bool = False, raw_format: str = "parquet") -> DataFrame:
    """Main training run: clean and store the raw tables (or reuse stored ones), fit and store the meta-model.

    Stored cleaned tables are reused when ``reuse`` is set, or when the run that
    stored them stopped before it saved its model, so that a restart picks up
    there; with ``reuse`` and nothing stored the run fails.  The model becomes
    the one that ranking jobs load.  Returns label and
    stored-model prediction per cleaned business record.
    """
    tables = workspace.current(spark, data_dir, "train_from_raw", "tables")
    if reuse and tables is None:
        raise FileNotFoundError(f"no stored cleaned tables for {data_dir}")
    if tables is None or not reuse and tables == workspace.current(spark, data_dir, "train_from_raw", "finished"):
        run = workspace.new_run_dir(spark, data_dir, "train_from_raw", "tables")
        rb, rr, ru = load_raw(spark, data_dir, raw_format, quarantine_dir=f"{run}/quarantine")
        write_cleaned(cleaning.clean_business(rb), cleaning.clean_reviews(rr), cleaning.clean_users(ru), run).collect()
        tables = workspace.publish(spark, data_dir, "train_from_raw", "tables", run_path=run)
    b, r, u = read_cleaned(spark, tables)
    feats = features.training_features(b, r, u)
    model = store_model(spark, data_dir, "meta_model", meta_model.fit_meta_model(feats))
    workspace.publish(spark, data_dir, "train_from_raw", "finished", run_path=tables)
    return meta_model.predict(model, feats, ["business_id", "line_no", "label"])


__all__ = [n for n in dir() if not n.startswith("_")]
