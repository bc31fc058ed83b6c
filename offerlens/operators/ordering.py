"""Global order without one giant partition.

A window with no partition key runs in a single task. These helpers give the same
running totals and ranks with bounded tasks: rows are cut into ordered buckets or
ranges, the totals of these form a small table whose running sums give each one's
offset, and what lies before a row in its own bucket or range is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import stored

DEFAULT_BUCKETS = 1024


def _order_buckets(df: DataFrame, col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``, non-decreasing in ``col``, from approximate equal-frequency edges.

    The edges (at most ``n_buckets`` doubles) are the only values brought to the Spark driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10 * n_buckets).alias("q")).first()
    edges = sorted({float(x) for x in (row.q or []) if x is not None})
    splits = [float("-inf")] + edges + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0.0))
    tmp = "_bucket_in"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(col).cast("double"))
    )
    return bucketed.drop(tmp)


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<v>_before`` (sum of ``v`` over rows strictly earlier in ``order_cols`` order)
    and ``<v>_total`` for each value column. ``order_cols`` must be unique per row.

    With ``partition_cols`` the sums restart in each group of those columns, and
    ``order_cols`` need only be unique within a group. A large group still spreads
    over many buckets, so no task holds a whole group.

    ``df`` is written once, as the edges of the buckets and the sums are both read from it. Callers reduce their rows first.
    """
    parts = list(partition_cols)
    b = _order_buckets(stored(df, "running-totals"), order_cols[0], n_buckets)
    totals = b.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    over_buckets = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*parts)
    totals = totals.select(
        *parts,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(over_buckets), F.lit(0)).alias(f"_bo_{v}") for v in value_cols],
        *[F.sum(f"_bt_{v}").over(everything).alias(f"{v}_total") for v in value_cols],
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumns({f"_bw_{v}": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in value_cols})
    if parts:
        # One row per group and bucket: its size follows the number of groups, so
        # adaptive execution picks the join from the measured size. Null group
        # values are a group of their own, hence the null-safe match.
        t = totals.select(*[F.col(c).alias(f"_tp_{c}") for c in [*parts, "_bucket"]], *totals.columns[len(parts) + 1 :])
        cond = [b[c].eqNullSafe(t[f"_tp_{c}"]) for c in [*parts, "_bucket"]]
        out = b.join(t, cond).drop(*[f"_tp_{c}" for c in [*parts, "_bucket"]])
    else:
        # One row per bucket: at most n_buckets + 1 rows whatever the data size.
        out = b.join(F.broadcast(totals), "_bucket")
    return out.withColumns({f"{v}_before": F.col(f"_bo_{v}") + F.col(f"_bw_{v}") for v in value_cols}).drop(
        "_bucket", *[f"_bo_{v}" for v in value_cols], *[f"_bw_{v}" for v in value_cols]
    )


def numbered(df: DataFrame, order_cols: Sequence[str], within: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add each row's position, from 0, in the order of ``order_cols`` among the rows that are equal in ``within``.

    Rows are range-partitioned by group and order, numbered where they then lie and written once below the
    checkpoint folder. The row counts of the partitions before it shift the numbers of each partition. So neither a
    large group nor a value that many rows share ends up in one task. Nulls come first, and null groups are groups.
    Rows that are equal in all these columns have neighbouring positions.
    """
    keys = [*within, *order_cols]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # The upper bits of the generated number are the partition's, the lower ones count its rows.
    rows = stored(laid_out, "ordered").withColumn("_part", F.shiftright("_at", 33))
    spans = rows.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spans.select(
        *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(within)],
        F.col("_part").alias("_in"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(within)]
    if not within:  # one row per partition
        shifts = F.broadcast(shifts)
    placed = rows.join(shifts, [F.col("_part") == F.col("_in"), *same])
    return placed.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))


def global_rank(df: DataFrame, order_col: str, tiebreak: Sequence[str], rank_name: str = "rank") -> DataFrame:
    """Rank every row 1..n ascending in ``order_col``, ties in the order of ``tiebreak``.

    Adds ``rank_name`` and ``n_total``.
    """
    placed = numbered(df, [order_col, *tiebreak], name=rank_name)
    return placed.withColumns({rank_name: F.col(rank_name) + 1, "n_total": F.lit(placed.count()).cast("long")})
