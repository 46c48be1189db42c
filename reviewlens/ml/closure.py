"""How likely a business is to be closed, judged by models that have not seen it.

Businesses are dealt into folds by their id.  The risk of a fold's businesses
comes from a forest that learned from the other folds alone, so whether a
business is known to be closed never enters its own risk.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.partitioning import arranged, materialize

FEATURES = ["idle_days", "stars", "review_count", "n_review_rows", "weighted_rating", "checkin_total", "tip_count"]
FOLDS = 5
PARTITIONS = 8
SEED = 42


def closure_forest(trees: int = 40, depth: int = 6) -> Pipeline:
    """Trees over all features whose leaves hold the share of closed businesses, ten at least."""
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=10, featureSubsetStrategy="all", seed=SEED, labelCol="closed"
    )
    return Pipeline(stages=[VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="features"), forest])


def closure_risk(businesses: DataFrame, folds: int = FOLDS, partitions: int = PARTITIONS) -> DataFrame:
    """``businesses`` (business_id, is_open of 0 or 1, the features) with ``closure_risk`` from 0 to 1.

    A missing feature counts as -1, below every real value.  Where no other
    fold has a business to learn from, the risk is 0.
    """
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_{c}") for c in FEATURES]
    fold = F.pmod(F.xxhash64("business_id"), F.lit(folds)).alias("fold")
    rows = businesses.select("business_id", "is_open", "idle_days", (1.0 - F.col("is_open")).alias("closed"), fold, *filled)
    rows = materialize(arranged(rows, partitions))
    present = [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    found = rows.limit(0).withColumn("prediction", F.lit(0.0))
    for own in present:
        asked = rows.filter(F.col("fold") == own)
        if len(present) == 1:
            scored = asked.withColumn("prediction", F.lit(0.0))
        else:
            scored = closure_forest().fit(rows.filter(F.col("fold") != own)).transform(asked).drop("features")
        found = found.union(scored)
    return found.select("business_id", "is_open", "idle_days", F.col("prediction").alias("closure_risk"))
