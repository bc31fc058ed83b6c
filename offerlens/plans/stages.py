"""The raw-to-processed stages and each step as a job over a tables folder."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import attribution, cleaning, conversions, history
from offerlens.session import store_dir
from offerlens.sources import read_source, read_stage, write_stage


@dataclass(frozen=True)
class Sources:
    """The raw tables of one tables folder, read lazily with declared schemas."""

    spark: SparkSession
    tables_dir: str

    @property
    def offers(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "offers")

    @property
    def profiles(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "profiles")

    @property
    def events(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "account_events")

    @property
    def feature_roles(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "feature_roles")

    @property
    def landing_files(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "landing_files")


def interim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy plan of the interim table (one labelled row per purchase and profile row)."""
    s = Sources(spark, tables_dir)
    return conversions.interim_plan(s.offers, s.profiles, s.events)


def processed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy plan of the processed table: interim rows plus the seven history and ratio features."""
    return history.build_features(interim_rows(spark, tables_dir))


def stage_home(spark: SparkSession, tables_dir: str) -> str:
    """The folder that holds the stage tables of one tables folder, in every run."""
    return store_dir(spark, "stages", hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def build_interim_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the interim table and return it as read back (stable ``index`` values)."""
    out = out_dir or stage_home(spark, tables_dir)
    return read_stage(spark, write_stage(interim_rows(spark, tables_dir), f"{out}/interim"))


def build_processed_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the interim table, then the processed table: its rows with the history features."""
    out = out_dir or stage_home(spark, tables_dir)
    interim = build_interim_table(spark, tables_dir, out)
    return read_stage(spark, write_stage(history.build_features(interim), f"{out}/processed"))


def dedup_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw event rows, payload struct unchanged."""
    return cleaning.dedup_rows(Sources(spark, tables_dir).events)


def flatten_event_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event row with the payload lifted into flat columns, repeats kept."""
    return cleaning.flatten_payload(Sources(spark, tables_dir).events)


def offer_channel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated catalogue with one 0/1 column per channel."""
    return cleaning.offer_flags(Sources(spark, tables_dir).offers)


def offer_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer receipts of the deduplicated log."""
    return cleaning.receipts(cleaning.dedup_rows(Sources(spark, tables_dir).events))


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of the deduplicated log."""
    return cleaning.purchases(cleaning.dedup_rows(Sources(spark, tables_dir).events))


def completion_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest catalogue discount and the sorted offer types completed per account and instant."""
    s = Sources(spark, tables_dir)
    return conversions.completion_rollup(cleaning.completions(cleaning.dedup_rows(s.events)), s.offers)


def label_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase labelled by the completions at its instant (no profile join)."""
    s = Sources(spark, tables_dir)
    return conversions.labelled_purchases(s.offers, s.events)


def clean_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profile rows with dates parsed, sentinels replaced and gaps filled."""
    return cleaning.clean_profiles(Sources(spark, tables_dir).profiles)


def asof_last_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with the account's latest offer received at or before it."""
    ev = cleaning.dedup_rows(Sources(spark, tables_dir).events)
    return attribution.asof_last_offer(cleaning.purchases(ev), cleaning.receipts(ev))


def attributed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of attributed purchases with the offer's catalogue details, flags and the label."""
    s = Sources(spark, tables_dir)
    ev = cleaning.dedup_rows(s.events)
    asof = attribution.asof_last_offer(cleaning.purchases(ev), cleaning.receipts(ev))
    labels = conversions.label_purchases(
        cleaning.purchases(ev), conversions.completion_rollup(cleaning.completions(ev), s.offers)
    )
    return attribution.attribute_purchases(asof, s.offers, labels)


# Reference SQL (DuckDB dialect) over views named like the raw tables. Tests compare
# the jobs above with these statements on the same tables. The interim and processed
# statements number rows arbitrarily, so ``index`` is left out of their comparison.

DEDUP_EVENT_LOG_SQL = "SELECT DISTINCT * FROM account_events"

FLATTEN_EVENT_PAYLOAD_SQL = """
SELECT account_id, event, time_since_test_start,
       struct_extract(value, 'amount') AS amount,
       coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS offer_id,
       struct_extract(value, 'reward') AS reward
FROM account_events
"""

OFFER_CHANNEL_FLAGS_SQL = """
SELECT id, offer_type, min_value, discount_value, duration,
       CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'web'), false) AS INTEGER) END AS web,
       CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'email'), false) AS INTEGER) END AS email,
       CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'mobile'), false) AS INTEGER) END AS mobile,
       CASE WHEN channels IS NULL THEN NULL ELSE CAST(coalesce(list_contains(channels, 'social'), false) AS INTEGER) END AS social
FROM (SELECT DISTINCT * FROM offers)
"""

OFFER_RECEIPTS_SQL = """
SELECT account_id,
       coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS received_offer_id,
       time_since_test_start AS received_time
FROM (SELECT DISTINCT * FROM account_events)
WHERE event = 'offer received'
"""

PURCHASE_EVENTS_SQL = """
SELECT account_id, time_since_test_start, struct_extract(value, 'amount') AS amount
FROM (SELECT DISTINCT * FROM account_events)
WHERE event = 'transaction'
"""

COMPLETION_ROLLUP_SQL = """
SELECT c.account_id, c.time_since_test_start,
       max(o.discount_value) AS max_discount,
       list_sort(list_distinct(list(o.offer_type))) AS completed_offer_types,
       count(*) AS n_completions
FROM (SELECT account_id, time_since_test_start,
             coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS offer_id
      FROM (SELECT DISTINCT * FROM account_events) WHERE event = 'offer completed') c
LEFT JOIN (SELECT DISTINCT * FROM offers) o ON c.offer_id = o.id
GROUP BY c.account_id, c.time_since_test_start
"""

LABEL_PURCHASES_SQL = f"""
SELECT p.account_id, p.time_since_test_start, p.amount, r.max_discount,
       CASE WHEN len(r.completed_offer_types) > 0 THEN array_to_string(r.completed_offer_types, ',') END
           AS completed_offer_types,
       CASE WHEN r.n_completions IS NOT NULL THEN p.amount + r.max_discount ELSE p.amount END AS real_amount,
       CAST(r.n_completions IS NOT NULL AS INTEGER) AS target_converted
FROM ({PURCHASE_EVENTS_SQL}) p
LEFT JOIN ({COMPLETION_ROLLUP_SQL}) r
  ON p.account_id = r.account_id AND p.time_since_test_start = r.time_since_test_start
"""

CLEAN_PROFILES_SQL = """
SELECT id,
       CASE WHEN age = 118 THEN -1 ELSE age END AS age,
       coalesce(gender, 'unknown') AS gender,
       coalesce(credit_card_limit, -1.0) AS credit_card_limit,
       reg AS registered_on,
       CAST(day(reg) AS INTEGER) AS reg_day,
       CAST(month(reg) AS INTEGER) AS reg_month,
       CAST(year(reg) AS INTEGER) AS reg_year
FROM (SELECT *, CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
                     THEN CAST(try_strptime(registered_on, '%Y%m%d') AS DATE) END AS reg
      FROM (SELECT DISTINCT * FROM profiles))
"""

INTERIM_TABLE_SQL = f"""
SELECT l.account_id, l.time_since_test_start, l.amount, l.max_discount, l.completed_offer_types,
       l.real_amount, l.target_converted, p.age, p.credit_card_limit, p.gender, p.registered_on,
       p.reg_day, p.reg_month, p.reg_year, row_number() OVER () AS index
FROM ({LABEL_PURCHASES_SQL}) l
JOIN ({CLEAN_PROFILES_SQL}) p ON l.account_id = p.id
"""

PROCESSED_TABLE_SQL = f"""
WITH h AS (
  SELECT *,
         count(*) OVER w AS n_transactions_so_far,
         coalesce(sum(real_amount) OVER w, 0.0) AS amount_cumulative,
         coalesce(sum(target_converted) OVER w, 0) AS n_conversions_so_far
  FROM ({INTERIM_TABLE_SQL})
  WINDOW w AS (PARTITION BY account_id
               ORDER BY time_since_test_start,
                        (coalesce(CAST(floor(amount * 100) AS BIGINT), 0) % 1073741824) * 2654435761 % 1073741824,
                        amount NULLS FIRST, real_amount NULLS FIRST,
                        target_converted, max_discount NULLS FIRST, completed_offer_types NULLS FIRST,
                        age, credit_card_limit NULLS FIRST, gender NULLS FIRST, registered_on NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT account_id, time_since_test_start, amount, max_discount, completed_offer_types, real_amount,
       target_converted, age, credit_card_limit, gender, registered_on, reg_day, reg_month, reg_year, index,
       real_amount / CASE WHEN credit_card_limit <> 0 THEN credit_card_limit ELSE 1 END AS real_amount_per_limit,
       n_transactions_so_far,
       amount_cumulative,
       CAST(n_conversions_so_far AS BIGINT) AS n_conversions_so_far,
       real_amount / CASE WHEN amount_cumulative > 0 THEN amount_cumulative ELSE 1 END
           AS pct_current_vs_total_session,
       real_amount / CASE WHEN credit_card_limit <> 0 THEN credit_card_limit ELSE 1 END AS amount_pct_limit,
       credit_card_limit / CASE WHEN real_amount <> 0 THEN real_amount ELSE 1 END AS limit_factor_vs_tx
FROM h
"""

ASOF_LAST_OFFER_SQL = f"""
WITH p AS ({PURCHASE_EVENTS_SQL}),
     r AS ({OFFER_RECEIPTS_SQL}),
     best AS (
       SELECT pi.account_id, pi.time_since_test_start, max(r.received_time) AS received_time
       FROM (SELECT DISTINCT account_id, time_since_test_start FROM p) pi
       JOIN r ON r.account_id = pi.account_id AND r.received_time <= pi.time_since_test_start
       GROUP BY 1, 2),
     pick AS (
       SELECT b.account_id, b.time_since_test_start, max(r.received_offer_id) AS received_offer_id, b.received_time
       FROM best b JOIN r ON r.account_id = b.account_id AND r.received_time = b.received_time
       GROUP BY b.account_id, b.time_since_test_start, b.received_time)
SELECT p.account_id, p.time_since_test_start, p.amount, pick.received_offer_id, pick.received_time
FROM p LEFT JOIN pick ON p.account_id = pick.account_id AND p.time_since_test_start = pick.time_since_test_start
"""

ATTRIBUTED_PURCHASES_SQL = f"""
WITH a AS ({ASOF_LAST_OFFER_SQL}),
     f AS ({OFFER_CHANNEL_FLAGS_SQL}),
     lab AS (SELECT account_id, time_since_test_start, max(target_converted) AS target_converted
             FROM ({LABEL_PURCHASES_SQL}) GROUP BY 1, 2)
SELECT a.account_id, a.time_since_test_start, a.amount, a.received_offer_id, f.offer_type, f.min_value,
       f.discount_value, f.duration, f.web, f.email, f.mobile, f.social,
       CAST(coalesce(lab.target_converted, 0) AS INTEGER) AS target_converted
FROM a LEFT JOIN f ON a.received_offer_id = f.id
LEFT JOIN lab ON a.account_id = lab.account_id AND a.time_since_test_start = lab.time_since_test_start
"""
