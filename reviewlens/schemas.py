"""Declared schemas of the raw exports and of the cleaned tables.

Raw tables arrive as parsed records of JSON Lines exports; the cleaned tables
keep only the columns the jobs use.  JSON parsing (``sources.jsonl``) uses the
raw field lists below, so a delivery of raw lines yields the same columns as
the stored exports.
"""

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.LongType()),
    T.StructField("takes_reservations", T.BooleanType()),
    T.StructField("wifi", T.StringType()),
])

# Raw fields of each export, in export order (without the record position).
RAW_FIELDS = {
    "business": T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("attributes", ATTRIBUTES),
        T.StructField("categories", T.StringType()),
    ]),
    "review": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]),
    "user": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("elite", T.StringType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
    ]),
    "checkin": T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("date", T.StringType()),
    ]),
    "tip": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("compliment_count", T.LongType()),
    ]),
}

# Stored table name of each export.
TABLE_OF_SOURCE = {
    "business": "businesses",
    "review": "reviews",
    "user": "users",
    "checkin": "checkins",
    "tip": "tips",
}

CLEAN_BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("categories", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("line_no", T.LongType()),
])

CLEAN_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

CLEAN_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("fans", T.LongType()),
])

# The nine meta-model features, in model vector order.
META_FEATURES = [
    "business_review_count",
    "average_business_rating",
    "normalized_review_count",
    "rating_deviation",
    "rating_review_interaction",
    "std_dev_of_ratings",
    "review_text_avg_length",
    "user_review_count",
    "user_average_rating",
]

HISTOGRAM = T.StructType([
    T.StructField("bin", T.LongType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("n", T.LongType()),
])
