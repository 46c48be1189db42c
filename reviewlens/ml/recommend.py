"""Recommending businesses: matrix factorisation of who rated what, and the best unrated ones for everybody.

A rating is modelled as the business's own level plus the product of two short
vectors, one of the user and one of the business, which alternating least
squares fit to what the levels leave unexplained.  A business's level is its
mean rating, drawn towards the mean of all ratings while it has few of its own,
so one five-star review does not put a business on everybody's list.

Scoring holds blocks of users against blocks of candidates, as one matrix
product each, and keeps the best few of each block; no table of all pairs of
users and businesses ever exists.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.partitioning import materialize
from reviewlens.operators.ranking import numbered, top_k_per_group
from reviewlens.workspace import ensure_checkpoint_dir

FACTORS = 10
ROUNDS = 10
REGULARISATION = 0.1
SEED = 42
#: Ratings of average height that every business's level counts besides its own.
PRIOR_RATINGS = 3
#: Users and candidates whose scores are one matrix product (8 bytes a score).
USERS_TOGETHER, CANDIDATES_TOGETHER = 1024, 4096


@dataclass(frozen=True)
class Recommender:
    """``users`` (user_id, user, factors) and ``businesses`` (business_id, business, level, factors); numbers follow the ids' order."""

    users: DataFrame
    businesses: DataFrame


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """One rating per user and business: the mean stars of all reviews that one wrote of the other."""
    return reviews.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))


def fit_recommender(ratings: DataFrame, factors: int = FACTORS, rounds: int = ROUNDS, blocks: int = 10) -> Recommender:
    """Learns from ``ratings`` (user_id, business_id, stars; one row per pair).

    ``blocks`` is the number of parts the factorisation works on side by side;
    raise it with the data.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    overall = ratings.agg(F.avg("stars")).scalar()
    own = ratings.groupBy("business_id").agg(F.sum("stars").alias("total"), F.count(F.lit(1)).alias("n"))
    levels = own.select(
        "business_id", ((F.col("total") + overall * PRIOR_RATINGS) / (F.col("n") + PRIOR_RATINGS)).alias("level")
    )
    users = numbered(ratings.select("user_id").distinct(), [F.asc("user_id")], "user")
    businesses = numbered(levels, [F.asc("business_id")], "business")
    left = materialize(
        ratings.join(users, "user_id")
        .join(businesses, "business_id")
        .select(
            F.col("user").cast("int").alias("user"),
            F.col("business").cast("int").alias("business"),
            (F.col("stars") - F.col("level")).cast("float").alias("rest"),
        )
    )
    model = ALS(
        userCol="user", itemCol="business", ratingCol="rest", rank=factors, maxIter=rounds, regParam=REGULARISATION,
        numUserBlocks=blocks, numItemBlocks=blocks, seed=SEED, checkpointInterval=5,
    ).fit(left)
    of_user = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("factors"))
    of_business = model.itemFactors.select(F.col("id").alias("business"), F.col("features").alias("factors"))
    return Recommender(materialize(users.join(of_user, "user")), materialize(businesses.join(of_business, "business")))


def predict_ratings(model: Recommender, pairs: DataFrame) -> DataFrame:
    """``pairs`` (with user_id and business_id) and the ``predicted_stars`` of each; unknown ids fall away."""
    known = pairs.join(model.users.select("user_id", F.col("factors").alias("_u")), "user_id").join(
        model.businesses.select("business_id", "level", F.col("factors").alias("_b")), "business_id"
    )
    product = F.aggregate(F.zip_with("_u", "_b", lambda u, b: u.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    return known.withColumn("predicted_stars", F.col("level") + product).drop("_u", "_b", "level")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, the earlier of equal ones; scores of minus infinity do not count."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        found = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[scores[found] > -np.inf]


def recommend(model: Recommender, ratings: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For every user the ``k`` ``candidates`` (business_id) with the highest predicted stars that the user has not rated.

    Returns (user_id, rank, business_id, predicted_stars); ties go to the
    smaller business id.  Candidates that nobody rated are unknown to the model
    and left out.  Each block of users is a task of its own on average, so what
    a task sorts does not grow with the users.
    """
    chosen = model.businesses.join(candidates.select("business_id").distinct(), "business_id", "left_semi")
    rated = ratings.join(chosen.select("business_id", "business"), "business_id").groupBy("user_id").agg(
        F.collect_list("business").alias("rated")
    )
    none = F.lit([]).cast("array<long>")
    users = model.users.join(rated, "user_id", "left").withColumn("rated", F.coalesce("rated", none))

    def blocks(rows: DataFrame, number: str, size: int, *columns: str) -> DataFrame:
        together = F.array_sort(F.collect_list(F.struct(number, *columns))).alias("rows")
        return rows.groupBy(F.floor(F.col(number) / size).alias(f"{number}_block")).agg(together)

    def of(name: str) -> Column:
        return F.col("rows")[name]

    tasks = 1 + model.users.count() // USERS_TOGETHER
    user_blocks = blocks(users, "user", USERS_TOGETHER, "factors", "rated").repartition(tasks, "user_block").select(
        of("user").alias("user"),
        F.flatten(of("factors")).alias("user_factors"),
        F.transform(of("rated"), F.size).alias("n_rated"),
        F.flatten(of("rated")).alias("rated"),
    )
    business_blocks = blocks(chosen, "business", CANDIDATES_TOGETHER, "level", "factors").select(
        of("business").alias("business"), of("level").alias("level"), F.flatten(of("factors")).alias("business_factors")
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                left = np.reshape(row.user_factors, (len(row.user), -1)).astype(np.float64)
                right = np.reshape(row.business_factors, (len(row.business), -1)).astype(np.float64)
                scores = left @ right.T + row.level
                # Businesses are in ascending order, so a rated one is found by its number.
                at = np.minimum(np.searchsorted(row.business, row.rated), len(row.business) - 1)
                here = row.business[at] == row.rated
                scores[np.repeat(np.arange(len(row.user)), row.n_rated)[here], at[here]] = -np.inf
                best = [_best(own, k) for own in scores]
                n = [len(b) for b in best]
                places, whose = np.concatenate(best), np.repeat(np.arange(len(n)), n)
                yield pd.DataFrame(
                    {"user": row.user[whose], "business": row.business[places], "predicted_stars": scores[whose, places]}
                )

    every = materialize(business_blocks).coalesce(1).hint("shuffle_replicate_nl")
    scored = user_blocks.crossJoin(every).mapInPandas(score, "user long, business long, predicted_stars double")
    top = top_k_per_group(scored, "user", k, [F.desc("predicted_stars"), F.asc("business")])
    return (
        top.join(model.users.select("user", "user_id"), "user")
        .join(chosen.select("business", "business_id"), "business")
        .select("user_id", "rank", "business_id", "predicted_stars")
    )
