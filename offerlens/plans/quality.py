"""Data-quality jobs: rejected events, bad registration dates, orphan purchases and
conflicting profiles. Jobs that quarantine rows write them as a table and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import validation
from offerlens.plans.stages import Sources
from offerlens.session import new_run_dir
from offerlens.sources import read_stage, write_stage


def validate_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw event rows the labelling cannot use, with the first broken rule, to a quarantine table."""
    s = Sources(spark, tables_dir)
    path = f"{out_dir or new_run_dir(spark, 'quarantine')}/rejected_events"
    write_stage(validation.event_violations(s.events, s.offers), path)
    return read_stage(spark, path)


VALIDATE_EVENT_LOG_SQL = """
WITH e AS (SELECT account_id, event, time_since_test_start, value,
                  coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS offer_id
           FROM account_events),
     c AS (SELECT DISTINCT id FROM offers),
     r AS (
       SELECT e.*, CASE
         WHEN event NOT IN ('offer received', 'offer viewed', 'transaction', 'offer completed') THEN 'unknown_tag'
         WHEN event = 'transaction' AND struct_extract(value, 'amount') IS NULL THEN 'null_amount'
         WHEN event IN ('offer received', 'offer viewed', 'offer completed') AND offer_id IS NULL THEN 'missing_offer'
         WHEN event IN ('offer received', 'offer viewed', 'offer completed') AND c.id IS NULL THEN 'unknown_offer'
         WHEN struct_extract(value, 'offer_id') IS NOT NULL AND struct_extract(value, 'offer id') IS NOT NULL
              AND struct_extract(value, 'offer_id') <> struct_extract(value, 'offer id') THEN 'conflicting_offer_ids'
       END AS reason
       FROM e LEFT JOIN c ON e.offer_id = c.id)
SELECT account_id, event, time_since_test_start, offer_id, reason FROM r WHERE reason IS NOT NULL
"""


def quarantine_bad_registration_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct profiles whose registration date does not parse to a quarantine table."""
    path = f"{out_dir or new_run_dir(spark, 'quarantine')}/bad_registration_dates"
    write_stage(validation.bad_registration_dates(Sources(spark, tables_dir).profiles), path)
    return read_stage(spark, path)


QUARANTINE_BAD_REGISTRATION_DATES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM profiles)
WHERE NOT coalesce(regexp_full_match(registered_on, '[0-9]{8}')
                   AND try_strptime(registered_on, '%Y%m%d') IS NOT NULL, false)
"""


def quarantine_orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose purchases the profile join drops, with their purchase totals."""
    s = Sources(spark, tables_dir)
    return validation.orphan_purchases(s.events, s.profiles)


QUARANTINE_ORPHAN_PURCHASES_SQL = """
SELECT account_id, count(*) AS n_purchases, sum(struct_extract(value, 'amount')) AS total_amount,
       min(time_since_test_start) AS first_time, max(time_since_test_start) AS last_time
FROM (SELECT DISTINCT * FROM account_events)
WHERE event = 'transaction' AND account_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
GROUP BY account_id
"""


def profile_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids with more than one distinct profile row."""
    return validation.profile_conflicts(Sources(spark, tables_dir).profiles)


PROFILE_ID_CONFLICTS_SQL = """
SELECT id, count(*) AS n_versions,
       count(DISTINCT credit_card_limit) + max(CASE WHEN credit_card_limit IS NULL THEN 1 ELSE 0 END) AS n_limits,
       min(credit_card_limit) AS min_limit, max(credit_card_limit) AS max_limit
FROM (SELECT DISTINCT * FROM profiles) GROUP BY id HAVING count(*) >= 2
"""
