"""Reading the stored exports (Parquet, one table per export)."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("businesses", "reviews", "users", "checkins", "tips", "feed_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, e.g. ``read_table(spark, "/data/exports", "reviews")``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
