"""Declared schemas of the site's tables. Tables are never read with inference."""

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

SLOT_COUNT = 10
# Column names of the ten stored recommendation slots, top1 first.
SLOT_COLUMNS = [f"top{i}_beer_id" for i in range(1, SLOT_COUNT + 1)]

BEERS = StructType([
    StructField("beer_id", LongType(), False),
    StructField("beer_name", StringType(), False),
    StructField("beer_style", StringType(), False),
    StructField("brewery_name", StringType(), False),
    StructField("beer_abv", DecimalType(5, 2), True),
    StructField("beer_image", StringType(), True),
])

ACCOUNTS = StructType([
    StructField("user_id", LongType(), False),
    StructField("username", StringType(), False),
    StructField("email", StringType(), False),
    StructField("is_superuser", BooleanType(), False),
    StructField("is_staff", BooleanType(), False),
    StructField("is_active", BooleanType(), False),
    StructField("first_name", StringType(), False),
    StructField("last_name", StringType(), False),
    StructField("date_joined", TimestampType(), False),
])

REVIEWS = StructType([
    StructField("review_id", LongType(), False),
    StructField("review_user_id", LongType(), False),
    StructField("review_beer_id", LongType(), False),
    StructField("review_time", TimestampType(), False),
    StructField("review_overall", DecimalType(2, 1), False),
    StructField("review_aroma", IntegerType(), False),
    StructField("review_appearance", IntegerType(), False),
    StructField("review_palate", IntegerType(), False),
    StructField("review_taste", IntegerType(), False),
])

RECOMMENDATIONS = StructType(
    [StructField("rec_id", LongType(), False),
     StructField("recommendation_user_id", LongType(), False)]
    + [StructField(c, LongType(), True) for c in SLOT_COLUMNS])

REVIEW_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("user_id", LongType(), False),
    StructField("action", StringType(), False),
    StructField("payload", StringType(), False),
    StructField("received_at", TimestampType(), False),
])

SIGNUP_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("payload", StringType(), False),
    StructField("received_at", TimestampType(), False),
])

API_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("user_id", LongType(), True),
    StructField("route", StringType(), False),
    StructField("beer_id", LongType(), True),
    StructField("review_id", LongType(), True),
    StructField("params", StructType([
        StructField("beer_name", StringType(), True),
        StructField("beer_style", StringType(), True),
        StructField("page", IntegerType(), True),
    ]), True),
    StructField("requested_at", TimestampType(), False),
])

DELETION_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("entity", StringType(), False),
    StructField("user_id", LongType(), True),
    StructField("beer_id", LongType(), True),
    StructField("requested_at", TimestampType(), False),
])

REVIEW_IMPORT = StructType(
    [StructField("source_file", StringType(), False),
     StructField("line_no", LongType(), False)]
    + [StructField(c, StringType(), False) for c in (
        "review_time", "review_overall", "review_aroma", "review_appearance",
        "review_palate", "review_taste", "review_user_id", "review_beer_id")])

CSV_FILES = StructType([
    StructField("file_id", LongType(), False),
    StructField("kind", StringType(), False),
    StructField("content", StringType(), False),
])

# The column order of a review CSV file as the bulk loader reads it.
REVIEW_CSV_COLUMNS = ["review_time", "review_overall", "review_aroma", "review_appearance",
                      "review_palate", "review_taste", "review_user_id", "review_beer_id"]

FACTORS = StructType([
    StructField("side", StringType(), False),
    StructField("id", LongType(), False),
    StructField("features", ArrayType(FloatType()), False),
])

TABLES = {
    "beers": BEERS,
    "accounts": ACCOUNTS,
    "beer_reviews": REVIEWS,
    "recommendations": RECOMMENDATIONS,
    "review_requests": REVIEW_REQUESTS,
    "signup_requests": SIGNUP_REQUESTS,
    "api_requests": API_REQUESTS,
    "deletion_requests": DELETION_REQUESTS,
    "review_import": REVIEW_IMPORT,
    "csv_files": CSV_FILES,
}
