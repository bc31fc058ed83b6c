"""Cleaning operators: exact dedup, payload flattening, channel flags, event splits
and profile cleaning.

Each takes column names as parameters with the raw tables' names as defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.columns import merged_offer_id
from offerlens.schemas import CHANNELS, TAG_COMPLETED, TAG_PURCHASE, TAG_RECEIVED


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows over every column, nested structs and arrays included.

    Nulls compare equal to nulls. Spark plans a partial (map-side) dedup before
    the shuffle, so repeated rows collapse before they cross the network.
    """
    return df.dropDuplicates()


def flatten_payload(events: DataFrame, value: str = "value") -> DataFrame:
    """Lift ``amount`` and ``reward`` out of the payload and merge the two offer-id spellings.

    ``offer_id`` wins over ``offer id`` when both are present. The struct is dropped.
    """
    v = F.col(value)
    return events.select(
        "account_id",
        "event",
        "time_since_test_start",
        v.getField("amount").alias("amount"),
        merged_offer_id(value).alias("offer_id"),
        v.getField("reward").alias("reward"),
    )


def array_flags(df: DataFrame, array_col: str = "channels", values: Sequence[str] = CHANNELS) -> DataFrame:
    """One 0/1 column per value: 1 when the array holds that exact string, else 0.

    A null array gives null flags. The array column is dropped.
    """
    arr = F.col(array_col)
    flags = {
        v: F.when(arr.isNull(), F.lit(None)).otherwise(
            F.coalesce(F.array_contains(arr, F.lit(v)), F.lit(False)).cast("int")
        ).cast("int")
        for v in values
    }
    return df.withColumns(flags).drop(array_col)


def offer_flags(offers: DataFrame) -> DataFrame:
    """The deduplicated catalogue with one 0/1 column per channel."""
    return array_flags(dedup_rows(offers)).select(
        "id", "offer_type", "min_value", "discount_value", "duration", *CHANNELS
    )


def purchases(events: DataFrame, tag: str = TAG_PURCHASE) -> DataFrame:
    """Purchases ``(account_id, time_since_test_start, amount)`` from an event log."""
    return events.filter(F.col("event") == tag).select(
        "account_id", "time_since_test_start", F.col("value").getField("amount").alias("amount")
    )


def receipts(events: DataFrame, tag: str = TAG_RECEIVED) -> DataFrame:
    """Offer receipts ``(account_id, received_offer_id, received_time)`` from an event log."""
    return events.filter(F.col("event") == tag).select(
        "account_id",
        merged_offer_id().alias("received_offer_id"),
        F.col("time_since_test_start").alias("received_time"),
    )


def completions(events: DataFrame, tag: str = TAG_COMPLETED) -> DataFrame:
    """Offer completions ``(account_id, time_since_test_start, offer_id)`` from an event log."""
    return events.filter(F.col("event") == tag).select(
        "account_id", "time_since_test_start", merged_offer_id().alias("offer_id")
    )


def strict_date(s: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Parse a date written exactly as eight digits ``yyyyMMdd``; anything else is null, never an error."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, fmt))


def date_parts(df: DataFrame, col: str = "registered_on", prefix: str = "reg") -> DataFrame:
    """Parse ``col`` strictly and add ``<prefix>_day``, ``<prefix>_month`` and ``<prefix>_year``."""
    parsed = df.withColumn(col, strict_date(col))
    return parsed.withColumns(
        {
            f"{prefix}_day": F.dayofmonth(col),
            f"{prefix}_month": F.month(col),
            f"{prefix}_year": F.year(col),
        }
    )


def fill_missing(df: DataFrame, fill: Mapping[str, object]) -> DataFrame:
    """Replace SQL nulls per column; columns the frame lacks are skipped. NaN is left alone."""
    present = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items() if c in df.columns}
    return df.withColumns(present) if present else df


def replace_sentinel(df: DataFrame, col: str, old: object, new: object) -> DataFrame:
    """Map the sentinel ``old`` to ``new``; nulls stay null."""
    c = F.col(col)
    return df.withColumn(col, F.when(c == old, F.lit(new)).otherwise(c))


PROFILE_FILL = {"gender": "unknown", "credit_card_limit": -1.0}
UNKNOWN_AGE = 118


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct raw profile rows, cleaned: age 118 -> -1, null gender -> 'unknown',
    null limit -> -1.0, registration date parsed strictly with its day, month and year."""
    p = dedup_rows(profiles)
    p = replace_sentinel(p, "age", UNKNOWN_AGE, -1)
    p = fill_missing(p, PROFILE_FILL)
    p = date_parts(p)
    return p.select(
        "id",
        F.col("age").cast("long").alias("age"),
        "gender",
        F.col("credit_card_limit").cast("double").alias("credit_card_limit"),
        "registered_on",
        "reg_day",
        "reg_month",
        "reg_year",
    )
