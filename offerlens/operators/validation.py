"""Validation of raw rows: rules the labelling relies on, and quarantine sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.columns import merged_offer_id
from offerlens.operators.cleaning import dedup_rows, strict_date
from offerlens.schemas import KNOWN_TAGS, TAG_COMPLETED, TAG_PURCHASE, TAG_RECEIVED, TAG_VIEWED
from offerlens.session import broadcast_if_small

OFFER_TAGS = (TAG_RECEIVED, TAG_VIEWED, TAG_COMPLETED)


def event_violations(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Every raw event row that breaks a rule, with the first rule it breaks.

    Rules in order: ``unknown_tag`` (tag not exactly one of the four), ``null_amount``
    (a purchase without amount), ``missing_offer`` (an offer event without offer id),
    ``unknown_offer`` (an offer id not in the catalogue), ``conflicting_offer_ids``
    (both spellings present and different). Repeated rows are all returned.
    """
    ids = broadcast_if_small(dedup_rows(offers.select(F.col("id").alias("_cat_id"))))
    v = F.col("value")
    oid = merged_offer_id()
    ev = events.withColumn("offer_id", oid).join(ids, F.col("offer_id") == F.col("_cat_id"), "left")
    tag = F.col("event")
    is_offer_tag = tag.isin(*OFFER_TAGS)
    spelled = v.getField("offer_id").isNotNull() & v.getField("offer id").isNotNull()
    reason = (
        F.when(~tag.isin(*KNOWN_TAGS), F.lit("unknown_tag"))
        .when((tag == TAG_PURCHASE) & v.getField("amount").isNull(), F.lit("null_amount"))
        .when(is_offer_tag & F.col("offer_id").isNull(), F.lit("missing_offer"))
        .when(is_offer_tag & F.col("_cat_id").isNull(), F.lit("unknown_offer"))
        .when(spelled & (v.getField("offer_id") != v.getField("offer id")), F.lit("conflicting_offer_ids"))
    )
    return (
        ev.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("account_id", "event", "time_since_test_start", "offer_id", "reason")
    )


def bad_registration_dates(profiles: DataFrame, col: str = "registered_on") -> DataFrame:
    """Distinct profile rows whose date is not a valid ``yyyyMMdd`` calendar date, as stored."""
    p = dedup_rows(profiles)
    return p.filter(strict_date(col).isNull())


def orphan_purchases(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per account with purchases but no profile: purchases, spend and activity span."""
    pur = dedup_rows(events).filter(F.col("event") == TAG_PURCHASE)
    # Totals first: a hot account reaches the join as one row.
    totals = pur.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.col("value").getField("amount")).alias("total_amount"),
        F.min("time_since_test_start").alias("first_time"),
        F.max("time_since_test_start").alias("last_time"),
    )
    ids = profiles.select(F.col("id").alias("account_id")).distinct()
    return totals.join(ids, "account_id", "left_anti")


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Ids with two or more distinct profile rows, with their distinct limits."""
    p = dedup_rows(profiles)
    lim = F.col("credit_card_limit")
    g = p.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        (F.count_distinct(lim) + F.max(lim.isNull().cast("int"))).cast("long").alias("n_limits"),
        F.min(lim).alias("min_limit"),
        F.max(lim).alias("max_limit"),
    )
    return g.filter(F.col("n_versions") >= 2)
