"""Forecasting a business's mean stars of a year from the reviews of the years before."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import parse_time_strict, review_weight, text_length
from reviewlens.ml.meta_model import PARTITIONS, meta_model_estimator
from reviewlens.operators.partitioning import arranged, materialize

FEATURES = ["past_reviews", "past_rating", "past_spread", "past_text_length"]


def yearly_examples(reviews: DataFrame) -> DataFrame:
    """One row per business and year with reviews in that year and before it.

    ``label`` is the mean stars of the year; the features sum up all years
    before it: number of reviews, length-weighted rating, spread of stars and
    mean text length.  ``age`` counts years back from the last full one (the
    year before the newest review's), so the current year has age -1.
    """
    weight = review_weight("text")
    years = materialize(
        reviews.groupBy("business_id", F.year(parse_time_strict("date")).alias("year")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").alias("stars"),
            F.sum(F.col("stars") * F.col("stars")).alias("squares"),
            F.sum(weight).alias("weight"),
            F.sum(F.col("stars") * weight).alias("weighted"),
            F.sum(text_length("text")).alias("length"),
        )
    )
    earlier = Window.partitionBy("business_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = {c: F.sum(c).over(earlier) for c in ("n", "stars", "squares", "weight", "weighted", "length")}
    summed = years.select(
        "business_id",
        (years.agg(F.max("year") - 1).scalar() - F.col("year")).alias("age"),
        (F.col("stars") / F.col("n")).alias("label"),
        *[value.alias(f"past_{c}") for c, value in past.items()],
    ).filter("past_n is not null")
    variance = (F.col("past_squares") - F.col("past_stars") * F.col("past_stars") / F.col("past_n")) / (F.col("past_n") - 1)
    return summed.select(
        "business_id",
        "age",
        "label",
        F.col("past_n").alias("past_reviews"),
        (F.col("past_weighted") / F.col("past_weight")).alias("past_rating"),
        F.when(F.col("past_n") > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(0.0).alias("past_spread"),
        (F.col("past_length") / F.col("past_n")).alias("past_text_length"),
    )


def fit_forecast(examples: DataFrame, partitions: int = PARTITIONS) -> PipelineModel:
    """A boosted model with the meta-model's settings over the four features of past reviews."""
    data = materialize(arranged(examples.select(*FEATURES, "label"), partitions))
    return meta_model_estimator(inputs=FEATURES).fit(data)
