"""Prior-history features per account, computed without one task per account.

An account's earlier rows are those with a smaller time, plus, among rows at the
same instant, those earlier in one fixed order. A window by account gives them in
a single shuffle. It would put a hot account (a shared kiosk holding a large share of all
rows) into one task, though, and AQE does not split window partitions. Accounts with very many rows
are therefore cut into blocks: (account, instant, sub-block), where an instant with
many rows is cut into enough sub-blocks to keep each one small. Block totals are a
small aggregate, which windows turn into each block's offset: one over the
account's days and one within each day. A window inside each block gives the
rest. The result equals one running window
ordered by (time, scattered amount, tiebreak), whatever the size of the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlens.functions.columns import guarded_ratio, positive_guarded_ratio
from offerlens.operators.ordering import prefix_sums
from offerlens.schemas import ENGINEERED_FEATURES, PROCESSED_COLUMNS

DEFAULT_BLOCK_ROWS = 1_000_000
# Multiplying by an odd number near the golden ratio of 2^32 scatters neighbouring whole numbers over the range.
SCATTER = 2654435761
SCATTER_RANGE = 1 << 30

# The running totals and their types.
HISTORY_TYPES = {"n_transactions_so_far": "long", "amount_cumulative": "double", "n_conversions_so_far": "long"}

# Order of an account's rows at one instant: by every content column of the interim
# table, so rows tied in all of them are identical apart from ``index`` and any order
# among them gives the same table.
INSTANT_ORDER = (
    "amount",
    "real_amount",
    "target_converted",
    "max_discount",
    "completed_offer_types",
    "age",
    "credit_card_limit",
    "gender",
    "registered_on",
)


def prior_history(
    df: DataFrame,
    key: str = "account_id",
    order: str = "time_since_test_start",
    tiebreak: Sequence[str] = INSTANT_ORDER,
    amount_col: str = "real_amount",
    label_col: str = "target_converted",
    max_block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_transactions_so_far``, ``amount_cumulative`` and ``n_conversions_so_far``.

    Counts and sums run over the rows before each row (the current row excluded),
    nulls skipped, 0 when there are none. The first ``tiebreak`` column is a number.
    """
    known = df.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
    # Ranges of the scattered amount cut large instants, so the order among tied rows is the same with and without cuts.
    cents = F.pmod(F.coalesce(F.floor(F.col(tiebreak[0]) * 100), F.lit(0)), F.lit(SCATTER_RANGE))
    rows = known.withColumn("_at", F.pmod(cents * F.lit(SCATTER), F.lit(SCATTER_RANGE)))
    large = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > max_block_rows).select(key)
    found = large.collect()  # one in ``max_block_rows`` rows at most
    columns = (key, order, tiebreak, amount_col, label_col)
    if not found:
        return _plain_history(rows, *columns)
    large = F.broadcast(df.sparkSession.createDataFrame(found, large.schema))
    return _plain_history(rows.join(large, key, "left_anti"), *columns).unionByName(
        _block_history(rows.join(large, key, "left_semi"), *columns, max_block_rows)
    )


def _sums_before(window: WindowSpec, amount_col: str, label_col: str, names: Sequence[str]) -> dict[str, Column]:
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = (F.count(F.lit(1)).over(before), F.coalesce(F.sum(amount_col).over(before), F.lit(0.0)), F.coalesce(F.sum(label_col).over(before), F.lit(0)))
    return dict(zip(names, sums, strict=True))


def _plain_history(rows: DataFrame, key: str, order: str, tiebreak: Sequence[str], amount_col: str, label_col: str) -> DataFrame:
    """The running totals of accounts that fit into a task."""
    sums = _sums_before(Window.partitionBy(key).orderBy(order, "_at", *tiebreak), amount_col, label_col, HISTORY_TYPES)
    return rows.repartition(key).withColumns({name: c.cast(HISTORY_TYPES[name]) for name, c in sums.items()}).drop("_at")


def _block_history(
    rows: DataFrame, key: str, order: str, tiebreak: Sequence[str], amount_col: str, label_col: str, max_block_rows: int
) -> DataFrame:
    """The running totals of accounts of any size, block by block."""
    inst = (
        rows.groupBy(key, order)
        .agg(F.count(F.lit(1)).alias("_inst_rows"))
        .select(key, order, F.greatest(F.lit(1), F.ceil(F.col("_inst_rows") / F.lit(max_block_rows))).alias("_nsub"))
    )
    rows = rows.join(inst, [key, order], "inner")
    # Dealing the rows out by sub-block keeps a hot instant off one task.
    rows = rows.withColumn("_sub", F.floor(F.col("_at") * F.col("_nsub") / F.lit(SCATTER_RANGE)))
    rows = rows.drop("_nsub").repartition(key, order, "_sub")

    blocks = rows.groupBy(key, order, "_sub").agg(
        F.count(F.lit(1)).alias("_b_n"),
        F.sum(amount_col).alias("_b_amt"),
        F.sum(label_col).alias("_b_conv"),
    )
    # Blocks before a block: those of the account's earlier days, as one row per day, and the earlier ones of its day.
    blocks = blocks.withColumn("_day", F.floor(order))
    totals = ("_b_n", "_b_amt", "_b_conv")
    days = blocks.groupBy(key, "_day").agg(*[F.sum(t).alias(t) for t in totals])
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(key, "_day").orderBy(order, "_sub").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda t, window: F.coalesce(F.sum(t).over(window), F.lit(0))
    days = days.select(key, "_day", *[so_far(t, earlier_days).alias(f"{t}_days") for t in totals])
    blocks = blocks.withColumns({f"{t}_blocks": so_far(t, earlier_blocks) for t in totals}).join(days, [key, "_day"])
    blocks = blocks.select(key, order, "_sub", *[(F.col(f"{t}_days") + F.col(f"{t}_blocks")).alias(o) for t, o in zip(totals, ("_o_n", "_o_amt", "_o_conv"))])

    within = Window.partitionBy(key, order, "_sub").orderBy("_at", *tiebreak)
    rows = rows.withColumns(_sums_before(within, amount_col, label_col, ("_w_n", "_w_amt", "_w_conv")))
    out = rows.join(blocks, [key, order, "_sub"], "inner")
    parts = zip(HISTORY_TYPES.items(), (("_o_n", "_w_n"), ("_o_amt", "_w_amt"), ("_o_conv", "_w_conv")), strict=True)
    return out.withColumns({name: (F.col(o) + F.col(w)).cast(kind) for (name, kind), (o, w) in parts}).drop(
        "_sub", "_at", "_o_n", "_o_amt", "_o_conv", "_w_n", "_w_amt", "_w_conv"
    )


def ratio_features(
    df: DataFrame,
    amount_col: str = "real_amount",
    limit_col: str = "credit_card_limit",
) -> DataFrame:
    """Ratios of the processed table.

    ``real_amount_per_limit`` and ``amount_pct_limit`` are amount over limit (a zero or
    null limit counts as 1, so the -1 sentinel gives negative ratios);
    ``limit_factor_vs_tx`` is limit over amount (zero or null amount counts as 1);
    ``pct_current_vs_total_session`` is amount over the prior cumulative amount when
    that is above 0, else over 1.
    """
    per_limit = guarded_ratio(amount_col, limit_col)
    return df.withColumns(
        {
            "real_amount_per_limit": per_limit,
            "pct_current_vs_total_session": positive_guarded_ratio(amount_col, "amount_cumulative"),
            "amount_pct_limit": per_limit,
            "limit_factor_vs_tx": guarded_ratio(limit_col, amount_col),
        }
    )


def build_features(df: DataFrame, tiebreak: Sequence[str] = INSTANT_ORDER, max_block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Interim rows to processed rows: the seven history and ratio features, in table order."""
    hist = prior_history(df, tiebreak=tiebreak, max_block_rows=max_block_rows)
    return ratio_features(hist).select(*PROCESSED_COLUMNS)


def outcome_free_features(df: DataFrame, key: str = "account_id", time: str = "time_since_test_start") -> DataFrame:
    """Processed rows with features that know nothing of the row's own outcome.

    The row's ``real_amount`` becomes the plain ``amount``, and its history covers only the
    account's rows at strictly earlier times.
    """
    instants = df.groupBy(key, time).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("real_amount"), F.lit(0.0)).alias("_amount"),
        F.coalesce(F.sum("target_converted"), F.lit(0)).alias("_converted"),
    )
    earlier = prefix_sums(instants, [time], ["_n", "_amount", "_converted"], partition_cols=[key]).select(
        key,
        time,
        F.col("_n_before").cast("long").alias("n_transactions_so_far"),
        F.col("_amount_before").cast("double").alias("amount_cumulative"),
        F.col("_converted_before").cast("long").alias("n_conversions_so_far"),
    )
    rows = df.drop(*ENGINEERED_FEATURES).withColumn("real_amount", F.col("amount"))
    return ratio_features(rows.join(earlier, [key, time])).select(*PROCESSED_COLUMNS)


class BuildFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage wrapping :func:`build_features`; its parameters survive save and load."""

    tiebreak = Param(Params._dummy(), "tiebreak", "columns ordering rows at one instant", TypeConverters.toListString)
    maxBlockRows = Param(Params._dummy(), "maxBlockRows", "most rows of an account, or of a block of a larger one, in a task", TypeConverters.toInt)

    def __init__(self, tiebreak: Sequence[str] = INSTANT_ORDER, maxBlockRows: int = DEFAULT_BLOCK_ROWS):
        super().__init__()
        self._setDefault(tiebreak=list(INSTANT_ORDER), maxBlockRows=DEFAULT_BLOCK_ROWS)
        self._set(tiebreak=list(tiebreak), maxBlockRows=maxBlockRows)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_features(
            dataset, tiebreak=self.getOrDefault(self.tiebreak), max_block_rows=self.getOrDefault(self.maxBlockRows)
        )
