"""The gradient-boosted meta-model that scores businesses.

Settings: 100 trees of depth 3, learning rate 0.1, seed 42, squared error, all
rows, no hold-out.  Spark fits each later tree to twice the residual
(the gradient of squared error), so the per-tree step is half the learning
rate to give the intended shrinkage of 0.1 per tree.  256 bins keep the
split points fine enough for many distinct ratings.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.partitioning import arranged
from reviewlens.schemas import META_FEATURES
from reviewlens.workspace import ensure_checkpoint_dir

TREES = 100
DEPTH = 3
LEARNING_RATE = 0.1
SEED = 42
BINS = 256
#: Tasks of a boosting pass; raise it with the number of businesses.
PARTITIONS = 8


def meta_model_estimator(
    trees: int = TREES,
    depth: int = DEPTH,
    rate: float = LEARNING_RATE,
    seed: int = SEED,
    inputs: Sequence[str] = META_FEATURES,
) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate / 2.0,
        seed=seed,
        maxBins=BINS,
        lossType="squared",
        subsamplingRate=1.0,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_meta_model(features: DataFrame, label: str = "label", partitions: int = PARTITIONS, **params) -> PipelineModel:
    """Fits the meta-model on every row of ``features`` (the nine columns and ``label``).

    The feature table is checkpointed first: the boosting loop reads it a
    hundred times, and a lost executor then re-reads a small stored table
    instead of recomputing the review aggregation.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    data = features.select(*META_FEATURES, F.col(label).alias("label"))
    data = arranged(data, partitions).checkpoint(eager=True)
    return meta_model_estimator(**params).fit(data)


def predict(model: PipelineModel, features: DataFrame, keep: list[str]) -> DataFrame:
    """One raw score per row, with the ``keep`` columns."""
    return model.transform(features).select(*keep, "prediction")


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Share of the total impurity reduction of each feature over all trees."""
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    return [(name, float(imp[i])) for i, name in enumerate(META_FEATURES)]
