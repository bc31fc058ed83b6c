"""Profiling and conversion reports over the raw sources and the interim table.

Each job takes a Spark session and a tables folder and returns a small,
aggregated DataFrame. Beside each job is its reference SQL (DuckDB dialect,
over views named like the raw tables); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.columns import band_label
from offerlens.operators import cleaning, conversions, profiling
from offerlens.plans.stages import (
    CLEAN_PROFILES_SQL,
    FLATTEN_EVENT_PAYLOAD_SQL,
    INTERIM_TABLE_SQL,
    OFFER_CHANNEL_FLAGS_SQL,
    PROCESSED_TABLE_SQL,
    Sources,
    interim_rows,
    processed_rows,
)

# --- raw-source audits -----------------------------------------------------------


def raw_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct and duplicate rows of each raw source as the jobs read it."""
    s = Sources(spark, tables_dir)
    offers = cleaning.array_flags(s.offers)
    events = cleaning.flatten_payload(s.events)
    return (
        profiling.shape_audit(offers, "offers")
        .unionByName(profiling.shape_audit(s.profiles, "profiles"))
        .unionByName(profiling.shape_audit(events, "account_events"))
    )


RAW_SHAPE_AUDIT_SQL = f"""
WITH o AS (SELECT id, offer_type, min_value, discount_value, duration,
                  CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'web'), false) AS INTEGER) END AS web,
                  CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'email'), false) AS INTEGER) END AS email,
                  CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'mobile'), false) AS INTEGER) END AS mobile,
                  CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'social'), false) AS INTEGER) END AS social
           FROM offers),
     e AS ({FLATTEN_EVENT_PAYLOAD_SQL})
SELECT 'offers' AS table_name, (SELECT count(*) FROM o) AS n_rows, 9 AS n_columns,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM o)) AS n_distinct_rows,
       (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT * FROM o)) AS n_duplicate_rows
UNION ALL
SELECT 'profiles', (SELECT count(*) FROM profiles), 5,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles)),
       (SELECT count(*) FROM profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles))
UNION ALL
SELECT 'account_events', (SELECT count(*) FROM e), 6,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM e)),
       (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e))
"""


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL nulls per column of the distinct raw profiles."""
    return profiling.null_counts(cleaning.dedup_rows(Sources(spark, tables_dir).profiles))


PROFILE_NULL_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM profiles)
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null, count(*) AS n_rows FROM p
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL), count(*) FROM p
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), count(*) FROM p
UNION ALL SELECT 'credit_card_limit', count(*) FILTER (WHERE credit_card_limit IS NULL), count(*) FROM p
UNION ALL SELECT 'registered_on', count(*) FILTER (WHERE registered_on IS NULL), count(*) FROM p
"""


def event_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the distinct flattened event rows."""
    flat = cleaning.dedup_rows(cleaning.flatten_payload(Sources(spark, tables_dir).events))
    return profiling.null_counts(flat)


EVENT_NULL_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({FLATTEN_EVENT_PAYLOAD_SQL}))
SELECT 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS n_null, count(*) AS n_rows FROM e
UNION ALL SELECT 'event', count(*) FILTER (WHERE event IS NULL), count(*) FROM e
UNION ALL SELECT 'time_since_test_start', count(*) FILTER (WHERE time_since_test_start IS NULL), count(*) FROM e
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL), count(*) FROM e
UNION ALL SELECT 'offer_id', count(*) FILTER (WHERE offer_id IS NULL), count(*) FROM e
UNION ALL SELECT 'reward', count(*) FILTER (WHERE reward IS NULL), count(*) FROM e
"""


def raw_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per column of the three raw sources, null counting as a value."""
    s = Sources(spark, tables_dir)
    return (
        profiling.distinct_counts(cleaning.array_flags(s.offers), "offers")
        .unionByName(profiling.distinct_counts(s.profiles, "profiles"))
        .unionByName(profiling.distinct_counts(cleaning.flatten_payload(s.events), "account_events"))
    )


def _distinct_sql(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM {source}"
        for c in cols
    )


RAW_DISTINCT_COUNTS_SQL = (
    f"WITH o AS ({OFFER_CHANNEL_FLAGS_SQL.replace('(SELECT DISTINCT * FROM offers)', 'offers')}), "
    f"e AS ({FLATTEN_EVENT_PAYLOAD_SQL})\n"
    + _distinct_sql(
        "offers", "o", ["id", "offer_type", "min_value", "discount_value", "duration", "web", "email", "mobile", "social"]
    )
    + "\nUNION ALL\n"
    + _distinct_sql("profiles", "profiles", ["id", "age", "gender", "credit_card_limit", "registered_on"])
    + "\nUNION ALL\n"
    + _distinct_sql(
        "account_events", "e", ["account_id", "event", "time_since_test_start", "amount", "offer_id", "reward"]
    )
)


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each event tag as stored, over distinct flattened rows."""
    flat = cleaning.dedup_rows(cleaning.flatten_payload(Sources(spark, tables_dir).events))
    counts = flat.groupBy("event").agg(F.count(F.lit(1)).alias("n_events"))
    return profiling.with_share(counts, "n_events").orderBy(F.col("n_events").desc(), "event")


EVENT_TYPE_COUNTS_SQL = f"""
SELECT event, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM ({FLATTEN_EVENT_PAYLOAD_SQL}))
GROUP BY event ORDER BY n_events DESC, event
"""


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per gender value as stored, null as its own row."""
    p = cleaning.dedup_rows(Sources(spark, tables_dir).profiles)
    return profiling.value_counts(p, "gender", "n_profiles")


GENDER_COUNTS_SQL = """
SELECT gender, count(*) AS n_profiles FROM (SELECT DISTINCT * FROM profiles)
GROUP BY gender ORDER BY n_profiles DESC
"""


def registration_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned profiles per registration year, unparseable dates as a null year."""
    p = cleaning.clean_profiles(Sources(spark, tables_dir).profiles)
    return p.groupBy("reg_year").agg(F.count(F.lit(1)).alias("n_profiles")).orderBy(F.col("reg_year").asc_nulls_first())


REGISTRATION_YEAR_COUNTS_SQL = f"""
SELECT reg_year, count(*) AS n_profiles FROM ({CLEAN_PROFILES_SQL}) GROUP BY reg_year ORDER BY reg_year NULLS FIRST
"""


def registration_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned profiles per calendar month of registration, over all years."""
    p = cleaning.clean_profiles(Sources(spark, tables_dir).profiles)
    return p.groupBy("reg_month").agg(F.count(F.lit(1)).alias("n_profiles")).orderBy(F.col("reg_month").asc_nulls_first())


REGISTRATION_MONTH_COUNTS_SQL = f"""
SELECT reg_month, count(*) AS n_profiles FROM ({CLEAN_PROFILES_SQL}) GROUP BY reg_month ORDER BY reg_month NULLS FIRST
"""


def implausible_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profiles with raw age above 110, equal to the 118 sentinel, negative or null."""
    p = cleaning.dedup_rows(Sources(spark, tables_dir).profiles)
    age = F.col("age")
    return p.agg(
        F.count_if(age > 110).alias("n_over_110"),
        F.count_if(age == 118).alias("n_sentinel"),
        F.count_if(age < 0).alias("n_negative"),
        F.count_if(age.isNull()).alias("n_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )


IMPLAUSIBLE_AGE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE age > 110) AS n_over_110, count(*) FILTER (WHERE age = 118) AS n_sentinel,
       count(*) FILTER (WHERE age < 0) AS n_negative, count(*) FILTER (WHERE age IS NULL) AS n_null,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM profiles)
"""


def offers_by_type_and_discount(spark: SparkSession, tables_dir: str, offer_type: str = "discount") -> DataFrame:
    """Catalogue offers of one type with their channel flags, smallest discount first."""
    flags = cleaning.offer_flags(Sources(spark, tables_dir).offers)
    return flags.filter(F.col("offer_type") == offer_type).orderBy("discount_value", "id")


OFFERS_BY_TYPE_AND_DISCOUNT_SQL = f"""
SELECT * FROM ({OFFER_CHANNEL_FLAGS_SQL}) WHERE offer_type = 'discount' ORDER BY discount_value, id
"""


def amount_stats_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, mean and max of amount, time and reward per event tag, over distinct flattened rows."""
    flat = cleaning.dedup_rows(cleaning.flatten_payload(Sources(spark, tables_dir).events))
    return profiling.describe_by_group(
        flat, "event", ["amount", "time_since_test_start", "reward"], ["amount", "time", "reward"]
    )


AMOUNT_STATS_BY_EVENT_SQL = f"""
SELECT event, count(*) AS n_rows,
       min(amount) AS min_amount, avg(amount) AS mean_amount, max(amount) AS max_amount,
       min(time_since_test_start) AS min_time, avg(time_since_test_start) AS mean_time,
       max(time_since_test_start) AS max_time,
       min(reward) AS min_reward, avg(reward) AS mean_reward, max(reward) AS max_reward
FROM (SELECT DISTINCT * FROM ({FLATTEN_EVENT_PAYLOAD_SQL})) GROUP BY event
"""


def limit_stats_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, mean and max raw credit limit and age per raw gender value."""
    p = cleaning.dedup_rows(Sources(spark, tables_dir).profiles)
    return p.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.min("credit_card_limit").alias("min_credit_card_limit"),
        F.avg("credit_card_limit").alias("mean_credit_card_limit"),
        F.max("credit_card_limit").alias("max_credit_card_limit"),
        F.min("age").alias("min_age"),
        F.avg("age").alias("mean_age"),
        F.max("age").alias("max_age"),
    )


LIMIT_STATS_BY_GENDER_SQL = """
SELECT gender, count(*) AS n_profiles, min(credit_card_limit) AS min_credit_card_limit,
       avg(credit_card_limit) AS mean_credit_card_limit, max(credit_card_limit) AS max_credit_card_limit,
       min(age) AS min_age, avg(age) AS mean_age, max(age) AS max_age
FROM (SELECT DISTINCT * FROM profiles) GROUP BY gender
"""

# --- conversion reports over the interim table -----------------------------------


def _rate_sql(num: str, den: str, places: int = 3) -> str:
    scale = 10**places
    return f"CASE WHEN {den} > 0 THEN floor((2 * {scale} * {num} + {den}) / (2 * {den})) / {float(scale)} END"


def conversion_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender: unconverted and converted purchases and the conversion rate."""
    return profiling.conversion_pivot(interim_rows(spark, tables_dir), "gender")


CONVERSION_BY_GENDER_SQL = f"""
SELECT gender, CAST(count(*) FILTER (WHERE target_converted = 0) AS BIGINT) AS not_converted,
       CAST(count(*) FILTER (WHERE target_converted = 1) AS BIGINT) AS converted,
       {_rate_sql("count(*) FILTER (WHERE target_converted = 1)", "count(*)")} AS conversion_rate
FROM ({INTERIM_TABLE_SQL}) GROUP BY gender
"""


def conversion_by_registration_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate of purchases by the customer's registration year."""
    return profiling.rate_by(interim_rows(spark, tables_dir), "reg_year").orderBy(F.col("reg_year").asc_nulls_first())


CONVERSION_BY_REGISTRATION_YEAR_SQL = f"""
SELECT reg_year, count(*) AS n_rows, {_rate_sql("sum(target_converted)", "count(*)")} AS conversion_rate
FROM ({INTERIM_TABLE_SQL}) GROUP BY reg_year ORDER BY reg_year NULLS FIRST
"""


def conversion_by_registration_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate of purchases by the customer's registration month."""
    return profiling.rate_by(interim_rows(spark, tables_dir), "reg_month").orderBy(F.col("reg_month").asc_nulls_first())


CONVERSION_BY_REGISTRATION_MONTH_SQL = f"""
SELECT reg_month, count(*) AS n_rows, {_rate_sql("sum(target_converted)", "count(*)")} AS conversion_rate
FROM ({INTERIM_TABLE_SQL}) GROUP BY reg_month ORDER BY reg_month NULLS FIRST
"""

# Real-amount bands, left-closed, 50 wide: lower edges and labels.
AMOUNT_BAND_EDGES = (0, 50, 100, 150, 200, 250, 300)
AMOUNT_BAND_LABELS = ("0-49", "50-99", "100-149", "150-199", "200-249", "250-299")
# Age bands, left-closed, 10 wide; labels from 10 to 79 use an en dash (U+2013).
AGE_BAND_EDGES = (0, 10, 20, 30, 40, 50, 60, 70, 80)
AGE_BAND_LABELS = ("0-9", "10–19", "20–29", "30–39", "40–49", "50–59", "60–69", "70–79")


def conversion_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate by 50-wide band of real amount (a null amount falls in the top band)."""
    df = interim_rows(spark, tables_dir).withColumn(
        "amount_band", band_label("real_amount", AMOUNT_BAND_EDGES, AMOUNT_BAND_LABELS, "Unknown", "300+")
    )
    return profiling.rate_by(df, "amount_band").orderBy("conversion_rate", "amount_band")


def _band_sql(col: str, edges, labels, below: str, top: str) -> str:
    parts = [f"WHEN {col} < {edges[0]} THEN '{below}'"]
    parts += [f"WHEN {col} < {hi} THEN '{lab}'" for hi, lab in zip(edges[1:], labels)]
    return "CASE " + " ".join(parts) + f" ELSE '{top}' END"


CONVERSION_BY_AMOUNT_BAND_SQL = f"""
SELECT amount_band, count(*) AS n_rows, {_rate_sql("sum(target_converted)", "count(*)")} AS conversion_rate
FROM (SELECT *, {_band_sql("real_amount", AMOUNT_BAND_EDGES, AMOUNT_BAND_LABELS, "Unknown", "300+")} AS amount_band
      FROM ({INTERIM_TABLE_SQL}))
GROUP BY amount_band ORDER BY conversion_rate, amount_band
"""


def conversion_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate by ten-year age band (unknown age is -1; a null age falls in '80+')."""
    df = interim_rows(spark, tables_dir).withColumn(
        "age_band", band_label("age", AGE_BAND_EDGES, AGE_BAND_LABELS, "Unknown", "80+")
    )
    return profiling.rate_by(df, "age_band").orderBy("age_band")


CONVERSION_BY_AGE_BAND_SQL = f"""
SELECT age_band, count(*) AS n_rows, {_rate_sql("sum(target_converted)", "count(*)")} AS conversion_rate
FROM (SELECT *, {_band_sql("age", AGE_BAND_EDGES, AGE_BAND_LABELS, "Unknown", "80+")} AS age_band
      FROM ({INTERIM_TABLE_SQL}))
GROUP BY age_band ORDER BY age_band
"""


def conversion_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each conversion class."""
    counts = interim_rows(spark, tables_dir).groupBy("target_converted").agg(F.count(F.lit(1)).alias("n_rows"))
    return profiling.with_share(counts, "n_rows").orderBy("target_converted")


CONVERSION_CLASS_COUNTS_SQL = f"""
SELECT target_converted, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({INTERIM_TABLE_SQL}) GROUP BY target_converted ORDER BY target_converted
"""


def completed_offer_type_counts(spark: SparkSession, tables_dir: str, unknown_age_only: bool = True) -> DataFrame:
    """Frequency of each completed-offer-type combination, by default for unknown-age customers only."""
    df = interim_rows(spark, tables_dir)
    if unknown_age_only:
        df = df.filter(F.col("age") < 0)
    return profiling.value_counts(df, "completed_offer_types", "n_rows", ascending=True)


COMPLETED_OFFER_TYPE_COUNTS_SQL = f"""
SELECT completed_offer_types, count(*) AS n_rows FROM ({INTERIM_TABLE_SQL}) WHERE age < 0
GROUP BY completed_offer_types ORDER BY n_rows
"""


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean real amount and mean time per conversion class, rounded to 2 places."""
    return (
        interim_rows(spark, tables_dir)
        .groupBy("target_converted")
        .agg(
            F.round(F.avg("real_amount"), 2).alias("avg_real_amount"),
            F.round(F.avg("time_since_test_start"), 2).alias("avg_time"),
        )
        .orderBy("target_converted")
    )


CLASS_MEANS_SQL = f"""
SELECT target_converted, round(avg(real_amount), 2) AS avg_real_amount, round(avg(time_since_test_start), 2) AS avg_time
FROM ({INTERIM_TABLE_SQL}) GROUP BY target_converted ORDER BY target_converted
"""

# The engineered features in the order the class-statistics report lists them.
FEATURE_STATS_ORDER = (
    "limit_factor_vs_tx",
    "amount_pct_limit",
    "pct_current_vs_total_session",
    "n_conversions_so_far",
    "amount_cumulative",
    "n_transactions_so_far",
    "real_amount_per_limit",
)


def feature_class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engineered feature and class: rounded mean, sample stddev and row count."""
    return profiling.feature_stats(processed_rows(spark, tables_dir), "target_converted", FEATURE_STATS_ORDER)


FEATURE_CLASS_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, target_converted, round(avg({f}), 4) AS mean, round(stddev_samp({f}), 4) AS stddev, "
    f"count(*) AS n_rows FROM processed GROUP BY target_converted"
    for f in FEATURE_STATS_ORDER
)
FEATURE_CLASS_STATS_SQL = f"WITH processed AS ({PROCESSED_TABLE_SQL})\n" + FEATURE_CLASS_STATS_SQL


def interim_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` interim rows by account, time and amount (nulls first), index left out."""
    return (
        interim_rows(spark, tables_dir)
        .orderBy(F.col("account_id"), F.col("time_since_test_start"), F.col("amount").asc_nulls_first())
        .limit(n)
        .select(
            "account_id", "time_since_test_start", "amount", "real_amount", "target_converted",
            "gender", "age", "credit_card_limit",
        )
    )


INTERIM_PREVIEW_SQL = f"""
SELECT account_id, time_since_test_start, amount, real_amount, target_converted, gender, age, credit_card_limit
FROM ({INTERIM_TABLE_SQL}) ORDER BY account_id, time_since_test_start, amount NULLS FIRST LIMIT 20
"""


def account_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: purchases, conversions, spend, conversion rate and activity span.

    Purchases are totalled first, so a hot account reaches the profile join as one row; an
    account with several profile rows counts each purchase once per row.
    """
    s = Sources(spark, tables_dir)
    totals = conversions.labelled_purchases(s.offers, s.events).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("target_converted").alias("converted"),
        F.sum("amount").alias("amount"),
        F.sum("real_amount").alias("real_amount"),
        F.min("time_since_test_start").alias("first_time"),
        F.max("time_since_test_start").alias("last_time"),
    )
    copies = cleaning.dedup_rows(s.profiles).groupBy(F.col("id").alias("account_id")).agg(F.count(F.lit(1)).alias("copies"))
    return totals.join(copies, "account_id").select(
        "account_id",
        (F.col("n") * F.col("copies")).alias("n_purchases"),
        (F.col("converted") * F.col("copies")).alias("n_converted"),
        (F.col("converted") / F.col("n")).alias("conversion_rate"),
        (F.col("amount") * F.col("copies")).alias("total_amount"),
        (F.col("real_amount") * F.col("copies")).alias("total_real_amount"),
        "first_time",
        "last_time",
    )


ACCOUNT_CONVERSION_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS n_purchases, CAST(sum(target_converted) AS BIGINT) AS n_converted,
       sum(target_converted) / count(*) AS conversion_rate, sum(amount) AS total_amount,
       sum(real_amount) AS total_real_amount, min(time_since_test_start) AS first_time,
       max(time_since_test_start) AS last_time
FROM ({INTERIM_TABLE_SQL}) GROUP BY account_id
"""


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and tail percentiles of purchase amounts per gender and overall.

    ``percentile_approx`` keeps a mergeable sketch per partition; the rank error is
    at most ``n / accuracy``. The overall row comes from the same pass (a rollup).
    """
    probs = [0.25, 0.5, 0.75, 0.95, 0.99]
    df = interim_rows(spark, tables_dir).filter(F.col("amount").isNotNull())
    g = df.rollup("gender").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("amount", probs, accuracy).alias("_q"),
        F.grouping_id().alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("gender")).alias("gender"),
        "n_rows",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95", "p99"])],
    )
