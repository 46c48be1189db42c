"""Loading and cleaning the stored exports for a job."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning
from reviewlens.sources.tables import read_table

DEFAULT_CATEGORY = "restaurants"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def business(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_business(raw(spark, data_dir, "businesses"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(raw(spark, data_dir, "reviews"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(raw(spark, data_dir, "users"))


def cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return business(spark, data_dir), reviews(spark, data_dir), users(spark, data_dir)
