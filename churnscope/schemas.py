"""Declared schemas of the raw inputs; readers bind columns by name and cast to these types."""

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("loyalty_card", T.StringType()),
    T.StructField("clv", T.DoubleType()),
    T.StructField("enrollment_type", T.StringType()),
    T.StructField("enrollment_year", T.IntegerType()),
    T.StructField("enrollment_month", T.IntegerType()),
    T.StructField("cancellation_year", T.IntegerType()),
    T.StructField("cancellation_month", T.IntegerType()),
])

ACTIVITY = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("flights", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("points_accumulated", T.DoubleType()),
    T.StructField("points_redeemed", T.DoubleType()),
    T.StructField("dollar_redeemed", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CALENDAR = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("start_of_month", T.DateType()),
    T.StructField("start_of_quarter", T.DateType()),
    T.StructField("start_of_year", T.DateType()),
])

PLAYBOOK = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("timing", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rationale", T.StringType()),
    T.StructField("metric", T.StringType()),
])

# Export headers that do not reduce to the column name by lower-casing and replacing spaces
# with underscores ("Marital Status" -> marital_status needs no entry).
EXPORT_HEADERS = {
    "Loyalty Number": "member_id",
    "Total Flights": "flights",
    "Dollar Cost Points Redeemed": "dollar_redeemed",
}
