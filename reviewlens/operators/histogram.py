"""Equal-width histograms as tables.

With a = min and b = max of the non-null values (a - 0.5 and b + 0.5 when they
are equal) and w = (b - a) / bins, bin i spans [a + i*w, a + (i+1)*w); the
last bin is closed on the right.  All bins are listed, empty ones with 0.
Only the one-row range reaches the Spark driver; the counts are a
partial-aggregated group-by on the bin number, so a hot value costs nothing
extra.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null
from reviewlens.schemas import HISTOGRAM


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its observed range.

    The range is one small aggregate fetched first (a single row), so the
    binning pass sees it as constants; the counts are one partial-aggregated
    group-by on the bin number.
    """
    spark = df.sparkSession
    values = df.select(finite_or_null(value).alias("x")).filter(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / float(bins)
    a, w = F.lit(lo), F.lit(width)

    def edge(i):
        return a + i.cast("double") * w

    i0 = F.floor((F.col("x") - a) / w).cast("long")
    # Settle values that floating point puts on the wrong side of an edge, then
    # close the last bin on the right.
    fixed = (
        F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1)
        .when(F.col("x") >= edge(F.col("_i") + 1), F.col("_i") + 1)
        .otherwise(F.col("_i"))
    )
    counts = (
        values.withColumn("_i", i0)
        .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
        .groupBy("bin")
        .count()
    )
    edges = spark.range(bins).select(F.col("id").alias("bin"), edge(F.col("id")).alias("lo"), edge(F.col("id") + 1).alias("hi"))
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
        .orderBy("bin")
    )
