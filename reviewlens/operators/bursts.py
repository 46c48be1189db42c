"""The busiest span of days in each business's reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _seconds(time: str) -> Column:
    """Seconds of a zone-less time since 1970."""
    return F.unix_date(F.to_date(time)).cast("long") * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def busiest_spans(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Per business the span of ``days`` with the most reviews, and the mean stars inside and outside it.

    ``reviews`` has business_id, stars and ``time`` (without time zone).  A span
    begins with one of the business's reviews; the earliest of equal ones counts.

    Reviews are dealt into stretches as long as a span.  A stretch and the next
    one hold every span that begins in it, so a business with very many reviews
    is shared out over as many tasks as it has stretches.  A span's figures are
    running totals at its end less those at its beginning.
    """
    length = days * DAY
    moments = reviews.groupBy("business_id", "time").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    moments = moments.withColumn("at", _seconds("time")).withColumn("own", F.floor(F.col("at") / length))
    dealt = moments.withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    before = Window.partitionBy("business_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def so_far(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    counted = dealt.withColumn("n_before", so_far("n")).withColumn("total_before", so_far("total"))
    begins = F.col("own") == F.col("stretch")
    review = F.struct("at", "n", "total", F.lit(False).alias("is_end"))
    end = F.struct((F.col("at") + length).alias("at"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), F.lit(True).alias("is_end"))
    marked = counted.select(
        "business_id", "stretch", "time", "n_before", "total_before", F.col("n").alias("own_n"), F.col("total").alias("own_total"),
        F.inline(F.when(begins, F.array(review, end)).otherwise(F.array(review))),
    )
    spans = marked.withColumn("n", so_far("n") - F.col("n_before")).withColumn("total", so_far("total") - F.col("total_before"))
    best = F.max_by(F.struct("time", "n", "total"), F.struct("n", (-F.col("at")).alias("earliest")))
    found = spans.filter("is_end").groupBy("business_id").agg(
        best.alias("span"), F.sum("own_n").alias("n_all"), F.sum("own_total").alias("total_all")
    )
    n_other = F.col("n_all") - F.col("span.n")
    return found.select(
        "business_id",
        F.col("span.time").alias("span_start"),
        F.col("span.n").alias("n_reviews"),
        (F.col("span.total") / F.col("span.n")).alias("avg_stars"),
        n_other.alias("n_other"),
        F.try_divide(F.col("total_all") - F.col("span.total"), n_other).alias("other_avg_stars"),
    )
