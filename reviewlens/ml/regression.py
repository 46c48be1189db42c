"""Least-squares lines: business stars on review count, and check-in counts on themselves.

Both use MLlib's normal-equation solver without penalty, which needs one
distributed pass for the summary statistics.  A constant regressor gives
slope 0 and the mean of the target as intercept.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null


def fit_line(df: DataFrame, x: str, y: str) -> PipelineModel:
    """Ordinary least squares of ``y`` on ``x`` with an intercept."""
    data = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    assembler = VectorAssembler(inputCols=["_x"], outputCol="_features")
    lr = LinearRegression(
        featuresCol="_features",
        labelCol="_y",
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    return Pipeline(stages=[assembler, lr]).fit(data)


def line_summary(model: PipelineModel, n_rows: DataFrame) -> DataFrame:
    """One row (slope, intercept, n_rows) from a fitted line and a one-row count."""
    lr = model.stages[-1]
    slope = float(lr.coefficients[0])
    intercept = float(lr.intercept)
    return n_rows.select(F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"), F.col("n_rows").cast("long"))


def _usable(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite_or_null(F.col(c).cast("double")).isNotNull()
    return df.filter(cond)


def business_rating_regression(business: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Line of declared stars on declared review count over records with both present."""
    used = _usable(business, ["stars", "review_count"])
    model = fit_line(used, "review_count", "stars")
    return model, line_summary(model, used.agg(F.count(F.lit(1)).alias("n_rows")))


def checkin_regression(counts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Line of each record's check-in count on itself (slope 1 and intercept 0 unless constant)."""
    used = counts.filter(F.col("checkin_count").isNotNull())
    model = fit_line(used.withColumn("_target", F.col("checkin_count")), "checkin_count", "_target")
    return model, line_summary(model, used.agg(F.count(F.lit(1)).alias("n_rows")))
