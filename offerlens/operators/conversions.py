"""Conversion labelling: completion rollup per account and instant, purchase labels,
and the customer join that produces the interim table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.cleaning import clean_profiles, completions, dedup_rows, purchases
from offerlens.schemas import INTERIM_COLUMNS
from offerlens.session import broadcast_if_small

KEY = ["account_id", "time_since_test_start"]


def catalogue(offers: DataFrame) -> DataFrame:
    """Distinct catalogue rows; rows equal in id are copies, so ids are unique afterwards."""
    return dedup_rows(offers)


def completion_rollup(completion_rows: DataFrame, offers: DataFrame) -> DataFrame:
    """Per (account, instant) with a completion: the largest catalogue discount among the
    completed offers (null if none is catalogued), their sorted distinct offer types
    (empty when none is catalogued) and the number of completion rows.

    The catalogue is broadcast after a size check. The aggregate is partial first,
    so a hot account's many completions combine map-side before the shuffle.
    """
    cat = broadcast_if_small(catalogue(offers).select(F.col("id"), "offer_type", "discount_value"))
    joined = completion_rows.join(cat, completion_rows["offer_id"] == cat["id"], "left")
    return joined.groupBy(*KEY).agg(
        F.max("discount_value").alias("max_discount"),
        F.array_sort(F.collect_set("offer_type")).alias("completed_offer_types"),
        F.count(F.lit(1)).alias("n_completions"),
    )


def label_purchases(purchase_rows: DataFrame, rollup: DataFrame) -> DataFrame:
    """Label each purchase by the completions at exactly its account and instant.

    ``target_converted`` is 1 on a match; ``real_amount`` is ``amount + max_discount``
    on a match (null if either is null), else ``amount``; the type set is comma-joined,
    null when there is no match or it is empty.
    """
    j = purchase_rows.join(rollup, KEY, "left")
    matched = F.col("n_completions").isNotNull()
    types = F.col("completed_offer_types")
    return j.select(
        "account_id",
        "time_since_test_start",
        "amount",
        "max_discount",
        F.when(matched & (F.size(types) > 0), F.array_join(types, ",")).alias("completed_offer_types"),
        F.when(matched, F.col("amount") + F.col("max_discount"))
        .otherwise(F.col("amount"))
        .alias("real_amount"),
        matched.cast("int").alias("target_converted"),
    )


def labelled_purchases(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases of the deduplicated log, labelled (no profile join)."""
    ev = dedup_rows(events)
    return label_purchases(purchases(ev), completion_rollup(completions(ev), offers))


def join_customers(fact: DataFrame, profiles_clean: DataFrame, key: str = "account_id") -> DataFrame:
    """Inner join of purchases to cleaned profiles; purchases without a profile vanish and an id
    with two distinct profile rows repeats its purchases. A hot account is split by AQE's skew join."""
    prof = profiles_clean.withColumnRenamed("id", key)
    return fact.join(prof, key, "inner")


def interim_plan(offers: DataFrame, profiles: DataFrame, events: DataFrame) -> DataFrame:
    """The three raw tables to one labelled row per purchase and profile row (the interim table).

    ``index`` is unique per row but its values depend on partitioning; never order,
    hash or join on it.
    """
    labelled = labelled_purchases(offers, events)
    joined = join_customers(labelled, clean_profiles(profiles))
    return joined.withColumn("index", F.monotonically_increasing_id()).select(*INTERIM_COLUMNS)
