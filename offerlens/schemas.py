"""Declared schemas of the raw sources and the stage tables.

Reading with a declared schema avoids an inference pass over the data and keeps
payload fields that a particular batch happens not to contain.
"""

from pyspark.sql import types as T

EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("amount", T.DoubleType()),
        T.StructField("offer id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("reward", T.DoubleType()),
    ]
)

OFFERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("min_value", T.LongType()),
        T.StructField("discount_value", T.LongType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("credit_card_limit", T.DoubleType()),
        T.StructField("registered_on", T.StringType()),
    ]
)

ACCOUNT_EVENTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("value", EVENT_PAYLOAD),
    ]
)

FEATURE_ROLES = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("auxiliar", T.BooleanType()),
        T.StructField("descritiva", T.BooleanType()),
        T.StructField("target", T.BooleanType()),
        T.StructField("hard_remove", T.BooleanType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)

SOURCES = {
    "offers": OFFERS,
    "profiles": PROFILES,
    "account_events": ACCOUNT_EVENTS,
    "feature_roles": FEATURE_ROLES,
    "landing_files": LANDING_FILES,
}

# Event tags the labelling understands, matched exactly (case and spaces count).
TAG_RECEIVED = "offer received"
TAG_VIEWED = "offer viewed"
TAG_PURCHASE = "transaction"
TAG_COMPLETED = "offer completed"
KNOWN_TAGS = (TAG_RECEIVED, TAG_VIEWED, TAG_PURCHASE, TAG_COMPLETED)

# Channels an offer can be sent through; one 0/1 flag column each.
CHANNELS = ("web", "email", "mobile", "social")

INTERIM = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("max_discount", T.LongType()),
        T.StructField("completed_offer_types", T.StringType()),
        T.StructField("real_amount", T.DoubleType()),
        T.StructField("target_converted", T.IntegerType()),
        T.StructField("age", T.LongType()),
        T.StructField("credit_card_limit", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("reg_day", T.IntegerType()),
        T.StructField("reg_month", T.IntegerType()),
        T.StructField("reg_year", T.IntegerType()),
        T.StructField("index", T.LongType()),
    ]
)

# Column names of the interim (labelled purchase) table, in order.
INTERIM_COLUMNS = tuple(INTERIM.names)

# The seven history and ratio features the processed table adds, in order.
ENGINEERED_FEATURES = (
    "real_amount_per_limit",
    "n_transactions_so_far",
    "amount_cumulative",
    "n_conversions_so_far",
    "pct_current_vs_total_session",
    "amount_pct_limit",
    "limit_factor_vs_tx",
)

PROCESSED_COLUMNS = INTERIM_COLUMNS + ENGINEERED_FEATURES
