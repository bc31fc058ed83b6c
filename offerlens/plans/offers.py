"""Offer-level reports: funnel counts per catalogue offer, conversion by the last
offer's channel, latest receipt per account, and approximate reach per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.columns import merged_offer_id
from offerlens.operators import attribution, cleaning, conversions
from offerlens.plans.stages import (
    ASOF_LAST_OFFER_SQL,
    ATTRIBUTED_PURCHASES_SQL,
    LABEL_PURCHASES_SQL,
    OFFER_RECEIPTS_SQL,
    Sources,
    attributed_purchases,
)
from offerlens.schemas import CHANNELS, TAG_COMPLETED, TAG_RECEIVED, TAG_VIEWED
from offerlens.session import broadcast_if_small


def offer_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue offer (plus one row for uncatalogued offers): receipts, views and
    completions, and distinct accounts at each stage, over the distinct event rows."""
    s = Sources(spark, tables_dir)
    cat = broadcast_if_small(cleaning.dedup_rows(s.offers).select(F.col("id").alias("offer_id"), "offer_type"))
    ev = (
        cleaning.dedup_rows(s.events)
        .filter(F.col("event").isin(TAG_RECEIVED, TAG_VIEWED, TAG_COMPLETED))
        .select("account_id", "event", merged_offer_id().alias("_oid"))
    )
    ev = ev.join(cat.select(F.col("offer_id").alias("_cid")), F.col("_oid") == F.col("_cid"), "left")
    tag = F.col("event")
    acct = F.col("account_id")
    agg = ev.groupBy(F.col("_cid").alias("offer_id")).agg(
        F.count_if(tag == TAG_RECEIVED).alias("n_received"),
        F.count_if(tag == TAG_VIEWED).alias("n_viewed"),
        F.count_if(tag == TAG_COMPLETED).alias("n_completed"),
        F.count_distinct(F.when(tag == TAG_RECEIVED, acct)).alias("accounts_received"),
        F.count_distinct(F.when(tag == TAG_VIEWED, acct)).alias("accounts_viewed"),
        F.count_distinct(F.when(tag == TAG_COMPLETED, acct)).alias("accounts_completed"),
    )
    rows = cat.unionByName(spark.createDataFrame([(None, None)], "offer_id string, offer_type string"))
    out = rows.join(agg, rows["offer_id"].eqNullSafe(agg["offer_id"]), "left").drop(agg["offer_id"])
    counts = ["n_received", "n_viewed", "n_completed", "accounts_received", "accounts_viewed", "accounts_completed"]
    return out.select(
        "offer_id", "offer_type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


OFFER_FUNNEL_COUNTS_SQL = """
WITH cat AS (SELECT DISTINCT id AS offer_id, offer_type FROM offers),
     ev AS (SELECT account_id, event,
                   coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS oid
            FROM (SELECT DISTINCT * FROM account_events)
            WHERE event IN ('offer received', 'offer viewed', 'offer completed')),
     agg AS (SELECT c.offer_id,
                    count(*) FILTER (WHERE event = 'offer received') AS n_received,
                    count(*) FILTER (WHERE event = 'offer viewed') AS n_viewed,
                    count(*) FILTER (WHERE event = 'offer completed') AS n_completed,
                    count(DISTINCT CASE WHEN event = 'offer received' THEN account_id END) AS accounts_received,
                    count(DISTINCT CASE WHEN event = 'offer viewed' THEN account_id END) AS accounts_viewed,
                    count(DISTINCT CASE WHEN event = 'offer completed' THEN account_id END) AS accounts_completed
             FROM ev LEFT JOIN cat c ON ev.oid = c.offer_id GROUP BY c.offer_id),
     rows_ AS (SELECT * FROM cat UNION ALL SELECT NULL, NULL)
SELECT r.offer_id, r.offer_type,
       coalesce(a.n_received, 0) AS n_received, coalesce(a.n_viewed, 0) AS n_viewed,
       coalesce(a.n_completed, 0) AS n_completed, coalesce(a.accounts_received, 0) AS accounts_received,
       coalesce(a.accounts_viewed, 0) AS accounts_viewed, coalesce(a.accounts_completed, 0) AS accounts_completed
FROM rows_ r LEFT JOIN agg a ON r.offer_id IS NOT DISTINCT FROM a.offer_id
"""


def conversion_by_last_offer_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate of purchases by the type and each channel of the last offer received.

    Purchases without a catalogued last offer form the channel 'none'; offers with an
    unknown channel list form 'unknown'. A purchase counts once per channel its offer uses.
    """
    a = attributed_purchases(spark, tables_dir)
    used = F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in CHANNELS]), lambda x: x.isNotNull())
    channels = (
        F.when(F.col("offer_type").isNull(), F.array(F.lit("none")))
        .when(F.col(CHANNELS[0]).isNull(), F.array(F.lit("unknown")))
        .otherwise(used)
    )
    exploded = a.select(
        F.when(F.col("offer_type").isNotNull(), F.col("offer_type")).alias("offer_type"),
        F.explode(channels).alias("channel"),
        "target_converted",
    )
    g = exploded.groupBy("offer_type", "channel").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("target_converted").cast("long").alias("n_converted")
    )
    return g.withColumn("conversion_rate", F.col("n_converted") / F.col("n_purchases"))


CONVERSION_BY_LAST_OFFER_CHANNEL_SQL = f"""
WITH a AS ({ATTRIBUTED_PURCHASES_SQL}),
     x AS (
       SELECT offer_type, 'none' AS channel, target_converted FROM a WHERE offer_type IS NULL
       UNION ALL SELECT offer_type, 'unknown', target_converted FROM a WHERE offer_type IS NOT NULL AND web IS NULL
       UNION ALL SELECT offer_type, 'web', target_converted FROM a WHERE offer_type IS NOT NULL AND web = 1
       UNION ALL SELECT offer_type, 'email', target_converted FROM a WHERE offer_type IS NOT NULL AND email = 1
       UNION ALL SELECT offer_type, 'mobile', target_converted FROM a WHERE offer_type IS NOT NULL AND mobile = 1
       UNION ALL SELECT offer_type, 'social', target_converted FROM a WHERE offer_type IS NOT NULL AND social = 1)
SELECT offer_type, channel, count(*) AS n_purchases, CAST(sum(target_converted) AS BIGINT) AS n_converted,
       sum(target_converted) / count(*) AS conversion_rate
FROM x GROUP BY offer_type, channel
"""


def latest_receipt_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account with receipts: the latest receipt (greatest offer id on a tie), receipts and distinct offers."""
    r = cleaning.receipts(cleaning.dedup_rows(Sources(spark, tables_dir).events))
    latest = F.max(F.struct("received_time", "received_offer_id"))
    return r.groupBy("account_id").agg(
        latest.getField("received_offer_id").alias("last_offer_id"),
        F.max("received_time").alias("last_received_time"),
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_distinct("received_offer_id").alias("n_offers"),
    )


LATEST_RECEIPT_PER_ACCOUNT_SQL = f"""
SELECT account_id, arg_max(received_offer_id, struct_pack(t := received_time, o := received_offer_id)) AS last_offer_id,
       max(received_time) AS last_received_time, count(*) AS n_receipts,
       count(DISTINCT received_offer_id) AS n_offers
FROM ({OFFER_RECEIPTS_SQL}) GROUP BY account_id
"""


def approx_distinct_accounts_by_tag(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw tag: exact rows and a HyperLogLog++ estimate of distinct accounts (relative sd ``rsd``)."""
    ev = Sources(spark, tables_dir).events
    return ev.groupBy("event").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
    )


def offer_completion_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed offer id: completions, how many followed a receipt of that offer by
    the same account, how many were viewed between that receipt and the completion,
    and the viewed share. A completion never viewed after receipt earned its reward
    without the offer being seen, so it says nothing about the offer's effect."""
    s = Sources(spark, tables_dir)
    per = attribution.completion_influence(cleaning.dedup_rows(s.events))
    agg = per.groupBy("offer_id").agg(
        F.sum("n_rows").cast("long").alias("n_completed"),
        F.sum(F.when(F.col("last_receipt").isNotNull(), F.col("n_rows")).otherwise(F.lit(0))).cast("long").alias(
            "n_received_before"
        ),
        F.sum(F.when(F.col("viewed_first"), F.col("n_rows")).otherwise(F.lit(0))).cast("long").alias("n_viewed_before"),
    )
    cat = broadcast_if_small(cleaning.dedup_rows(s.offers).select(F.col("id").alias("_cid"), "offer_type"))
    out = agg.join(cat, agg["offer_id"] == cat["_cid"], "left")
    return out.select(
        "offer_id",
        "offer_type",
        "n_completed",
        "n_received_before",
        "n_viewed_before",
        (F.col("n_viewed_before") / F.col("n_completed")).alias("viewed_share"),
    )


OFFER_COMPLETION_INFLUENCE_SQL = """
WITH flat AS (
    SELECT account_id, event, time_since_test_start AS t,
           coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS offer_id
    FROM (SELECT DISTINCT * FROM account_events)
    WHERE event IN ('offer received', 'offer viewed', 'offer completed')
), m AS (
    SELECT c.offer_id,
           (SELECT max(r.t) FROM flat r WHERE r.event = 'offer received' AND r.account_id = c.account_id
                AND r.offer_id = c.offer_id AND r.t <= c.t) AS last_receipt,
           (SELECT max(v.t) FROM flat v WHERE v.event = 'offer viewed' AND v.account_id = c.account_id
                AND v.offer_id = c.offer_id AND v.t <= c.t) AS last_view
    FROM flat c WHERE c.event = 'offer completed'
)
SELECT m.offer_id, o.offer_type, count(*) AS n_completed, count(last_receipt) AS n_received_before,
       count(*) FILTER (WHERE last_receipt IS NOT NULL AND last_view >= last_receipt) AS n_viewed_before,
       count(*) FILTER (WHERE last_receipt IS NOT NULL AND last_view >= last_receipt) / count(*) AS viewed_share
FROM m LEFT JOIN (SELECT DISTINCT id, offer_type FROM offers) o ON o.id = m.offer_id
GROUP BY m.offer_id, o.offer_type
"""


def offer_completion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed offer id: completions that follow a receipt of the same offer by the
    same account, the days from that latest receipt to the completion (min, mean, max),
    and how many completed within the offer's catalogue duration."""
    s = Sources(spark, tables_dir)
    per = attribution.completion_influence(cleaning.dedup_rows(s.events)).filter(F.col("last_receipt").isNotNull())
    cat = broadcast_if_small(
        cleaning.dedup_rows(s.offers).select(F.col("id").alias("_cid"), "offer_type", "duration")
    )
    lag = F.col("time_since_test_start") - F.col("last_receipt")
    rows = per.join(cat, per["offer_id"] == cat["_cid"], "left").withColumn("_lag", lag)
    n = F.col("n_rows")
    agg = rows.groupBy("offer_id", "offer_type", "duration").agg(
        F.sum(n).cast("long").alias("n_completed_after_receipt"),
        F.min("_lag").alias("min_lag_days"),
        (F.sum(F.col("_lag") * n) / F.sum(n)).alias("mean_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        F.sum(F.when(F.col("_lag") <= F.col("duration"), n).otherwise(F.lit(0))).cast("long").alias("n_within_duration"),
    )
    return agg.select(
        "offer_id",
        "offer_type",
        "duration",
        "n_completed_after_receipt",
        "min_lag_days",
        "mean_lag_days",
        "max_lag_days",
        F.when(F.col("duration").isNotNull(), F.col("n_within_duration")).alias("n_within_duration"),
    )


OFFER_COMPLETION_LAG_SQL = """
WITH flat AS (
    SELECT account_id, event, time_since_test_start AS t,
           coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS offer_id
    FROM (SELECT DISTINCT * FROM account_events)
    WHERE event IN ('offer received', 'offer completed')
), m AS (
    SELECT c.offer_id, c.t,
           (SELECT max(r.t) FROM flat r WHERE r.event = 'offer received' AND r.account_id = c.account_id
                AND r.offer_id = c.offer_id AND r.t <= c.t) AS last_receipt
    FROM flat c WHERE c.event = 'offer completed'
)
SELECT m.offer_id, o.offer_type, o.duration, count(*) AS n_completed_after_receipt,
       min(t - last_receipt) AS min_lag_days, avg(t - last_receipt) AS mean_lag_days,
       max(t - last_receipt) AS max_lag_days,
       CASE WHEN o.duration IS NOT NULL THEN count(*) FILTER (WHERE t - last_receipt <= o.duration) END
           AS n_within_duration
FROM m LEFT JOIN (SELECT DISTINCT id, offer_type, duration FROM offers) o ON o.id = m.offer_id
WHERE last_receipt IS NOT NULL
GROUP BY m.offer_id, o.offer_type, o.duration
"""


def conversion_by_offer_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate of purchases by the type of the last offer received and whether the
    purchase fell inside that offer's validity window (received time plus catalogue duration).

    ``offer_window`` is 'active' (within the duration), 'expired' (after it),
    'no_offer' (nothing received before the purchase) or 'uncatalogued' (the offer
    is not in the catalogue, so its duration is unknown).
    """
    s = Sources(spark, tables_dir)
    ev = cleaning.dedup_rows(s.events)
    asof = attribution.asof_last_offer(cleaning.purchases(ev), cleaning.receipts(ev))
    labels = conversions.label_purchases(
        cleaning.purchases(ev), conversions.completion_rollup(cleaning.completions(ev), s.offers)
    )
    key = ["account_id", "time_since_test_start"]
    lab = labels.groupBy(*key).agg(F.max("target_converted").alias("target_converted"))
    cat = broadcast_if_small(
        cleaning.dedup_rows(s.offers).select(F.col("id").alias("_cid"), "offer_type", "duration")
    )
    rows = asof.join(cat, asof["received_offer_id"] == cat["_cid"], "left").join(lab, key, "left")
    elapsed = F.col("time_since_test_start") - F.col("received_time")
    window = (
        F.when(F.col("received_time").isNull(), F.lit("no_offer"))
        .when(F.col("duration").isNull(), F.lit("uncatalogued"))
        .when(elapsed <= F.col("duration"), F.lit("active"))
        .otherwise(F.lit("expired"))
    )
    g = rows.groupBy("offer_type", window.alias("offer_window")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.coalesce(F.col("target_converted"), F.lit(0))).cast("long").alias("n_converted"),
    )
    return g.withColumn("conversion_rate", F.col("n_converted") / F.col("n_purchases"))


CONVERSION_BY_OFFER_WINDOW_SQL = f"""
WITH a AS ({ASOF_LAST_OFFER_SQL}),
     o AS (SELECT DISTINCT id, offer_type, duration FROM offers),
     lab AS (SELECT account_id, time_since_test_start, max(target_converted) AS target_converted
             FROM ({LABEL_PURCHASES_SQL}) GROUP BY 1, 2),
     x AS (
       SELECT o.offer_type,
              CASE WHEN a.received_time IS NULL THEN 'no_offer'
                   WHEN o.duration IS NULL THEN 'uncatalogued'
                   WHEN a.time_since_test_start - a.received_time <= o.duration THEN 'active'
                   ELSE 'expired' END AS offer_window,
              coalesce(lab.target_converted, 0) AS target_converted
       FROM a LEFT JOIN o ON a.received_offer_id = o.id
       LEFT JOIN lab ON a.account_id = lab.account_id AND a.time_since_test_start = lab.time_since_test_start)
SELECT offer_type, offer_window, count(*) AS n_purchases, CAST(sum(target_converted) AS BIGINT) AS n_converted,
       sum(target_converted) / count(*) AS conversion_rate
FROM x GROUP BY offer_type, offer_window
"""


def offer_funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel of the catalogue: receipts, views and completions of the offers sent
    through it, distinct accounts reached, and view and completion rates per receipt.

    The event log carries no channel, so an event counts once for every channel in
    its offer's catalogue list: 'unknown' when the list is missing, 'none' when the
    offer is not in the catalogue. The channel table (at most four rows per offer)
    is broadcast after a size check.
    """
    s = Sources(spark, tables_dir)
    cat = cleaning.dedup_rows(s.offers).select(
        F.col("id").alias("_cid"),
        F.explode(F.when(F.col("channels").isNull(), F.array(F.lit("unknown"))).otherwise(F.col("channels"))).alias(
            "channel"
        ),
    )
    cat = broadcast_if_small(cat.distinct())
    ev = (
        cleaning.dedup_rows(s.events)
        .filter(F.col("event").isin(TAG_RECEIVED, TAG_VIEWED, TAG_COMPLETED))
        .select("account_id", "event", merged_offer_id().alias("_oid"))
    )
    joined = ev.join(cat, ev["_oid"] == cat["_cid"], "left").select(
        "account_id", "event", F.coalesce(F.col("channel"), F.lit("none")).alias("channel")
    )
    tag = F.col("event")
    g = joined.groupBy("channel").agg(
        F.count_if(tag == TAG_RECEIVED).cast("long").alias("n_received"),
        F.count_if(tag == TAG_VIEWED).cast("long").alias("n_viewed"),
        F.count_if(tag == TAG_COMPLETED).cast("long").alias("n_completed"),
        F.count_distinct(F.when(tag == TAG_RECEIVED, F.col("account_id"))).cast("long").alias("accounts_received"),
    )
    rec = F.col("n_received")
    return g.select(
        "*",
        F.when(rec > 0, F.col("n_viewed") / rec).alias("view_rate"),
        F.when(rec > 0, F.col("n_completed") / rec).alias("completion_rate"),
    )


OFFER_FUNNEL_BY_CHANNEL_SQL = """
WITH cat AS (SELECT DISTINCT id AS cid, unnest(coalesce(channels, ['unknown'])) AS channel FROM offers),
     ev AS (SELECT account_id, event,
                   coalesce(struct_extract(value, 'offer_id'), struct_extract(value, 'offer id')) AS oid
            FROM (SELECT DISTINCT * FROM account_events)
            WHERE event IN ('offer received', 'offer viewed', 'offer completed')),
     j AS (SELECT ev.account_id, ev.event, coalesce(c.channel, 'none') AS channel
           FROM ev LEFT JOIN (SELECT DISTINCT cid, channel FROM cat) c ON ev.oid = c.cid)
SELECT channel,
       count(*) FILTER (WHERE event = 'offer received') AS n_received,
       count(*) FILTER (WHERE event = 'offer viewed') AS n_viewed,
       count(*) FILTER (WHERE event = 'offer completed') AS n_completed,
       count(DISTINCT CASE WHEN event = 'offer received' THEN account_id END) AS accounts_received,
       CASE WHEN count(*) FILTER (WHERE event = 'offer received') > 0
            THEN count(*) FILTER (WHERE event = 'offer viewed') / count(*) FILTER (WHERE event = 'offer received') END
           AS view_rate,
       CASE WHEN count(*) FILTER (WHERE event = 'offer received') > 0
            THEN count(*) FILTER (WHERE event = 'offer completed') / count(*) FILTER (WHERE event = 'offer received') END
           AS completion_rate
FROM j GROUP BY channel
"""
