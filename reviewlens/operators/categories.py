"""Category membership by exact, normalised name.

A record belongs to every distinct name among the comma-separated pieces of
its (cleaned) category list, trimmed and lowercased, empty pieces skipped.
Exploding the short per-record list is a narrow, row-local step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_names


def category_members(business: DataFrame) -> DataFrame:
    """One row per (category, record) with all record columns."""
    return business.withColumn("category", F.explode(category_names("categories")))


def category_sizes(business: DataFrame) -> DataFrame:
    """Member records (repeats included) and distinct business ids per category name."""
    return category_members(business).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("business_id").alias("n_businesses"),
    )
