"""K-means clusters of users by unscaled review count, average stars and fans.

k = 3, scalable k-means++ start (k-means||), at most 300 iterations, seed 42,
and a tolerance of 0 so the fit stops only at a fixed point of the
assignment: every centre is then the mean of its members and every member is
nearest to its own centre.  Clusters are renumbered by ascending centre
(review count, then average stars, then fans) so numbering is stable.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import finite_or_null

FEATURES = ["review_count", "average_stars", "fans"]
K = 3
MAX_ITER = 300
SEED = 42


def _complete():
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & finite_or_null(F.col(c).cast("double")).isNotNull()
    return cond


def _points(users: DataFrame) -> DataFrame:
    return users.filter(_complete())


def fit_user_clusters(users: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> PipelineModel:
    """Fits k-means and appends a stage that renumbers clusters by sorted centre."""
    points = _points(users).select(*[F.col(c).cast("double").alias(c) for c in FEATURES])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    km = KMeans(featuresCol="_features", predictionCol="_raw_cluster", k=k, maxIter=max_iter, seed=seed, tol=0.0, initMode="k-means||")
    fitted = Pipeline(stages=[assembler, km]).fit(points)
    centres = fitted.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda j: tuple(float(v) for v in centres[j]))
    case = " ".join(f"WHEN _raw_cluster = {raw} THEN {new}" for new, raw in enumerate(order))
    renumber = SQLTransformer(statement=f"SELECT *, CAST(CASE {case} END AS BIGINT) AS cluster FROM __THIS__")
    return PipelineModel(stages=[*fitted.stages, renumber])


def assign_clusters(model: PipelineModel, users: DataFrame) -> DataFrame:
    """(user_id, cluster) for every user; users lacking a feature get null."""
    points = _points(users).select("user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    assigned = model.transform(points).select("user_id", "cluster")
    others = users.filter(~_complete()).select("user_id", F.lit(None).cast("long").alias("cluster"))
    return assigned.unionByName(others)


def cluster_profiles(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Size and mean point of every cluster, from the final assignment."""
    points = _points(users).select("user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return (
        model.transform(points)
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.avg("review_count").alias("centre_review_count"),
            F.avg("average_stars").alias("centre_average_stars"),
            F.avg("fans").alias("centre_fans"),
        )
        .orderBy("cluster")
    )
