"""Per-business activity summaries over check-ins and tips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import parse_time_strict
from reviewlens.operators.cleaning import checkin_count


def checkin_times(date):
    """The times of one check-in record; null for a null record, and an unreadable time fails the job."""
    pieces = F.transform(F.split(F.col(date), ",", -1), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: p != "")
    return F.transform(kept, lambda p: parse_time_strict(p, "check-in time"))


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Records, total check-ins and first and last check-in time per business id.

    The earliest and latest time of each record are found inside the row
    (array min and max), so a record of thousands of times is never exploded.
    """
    times = checkin_times("date")
    per_record = checkins.select(
        "business_id",
        checkin_count().alias("checkin_count"),
        F.array_min(times).alias("_first"),
        F.array_max(times).alias("_last"),
    )
    return per_record.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("checkin_count").cast("long").alias("checkin_total"),
        F.min("_first").alias("first_checkin"),
        F.max("_last").alias("last_checkin"),
    )


def tip_activity(tips: DataFrame) -> DataFrame:
    """Tip volume, distinct authors, first and last tip time and compliments per business id."""
    t = tips.withColumn("_t", parse_time_strict("date", "tip date"))
    return t.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_tips"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("_t").alias("first_tip"),
        F.max("_t").alias("last_tip"),
        F.sum("compliment_count").cast("long").alias("total_compliments"),
    )
