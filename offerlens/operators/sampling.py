"""Seeded, partition-independent splits and samples.

Every random choice here is a hash of the row's own values and a seed, mapped to
a uniform number in [0, 1). The draw for a row is therefore the same however the
data is partitioned, repartitioned or recomputed after a lost executor, and no
random state lives in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.ordering import global_rank

_MANTISSA = 1 << 53


def uniform_draw(cols: Sequence[str | Column], seed: int, stream: str) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of ``cols``, ``seed`` and ``stream``.

    ``stream`` names the purpose of the draw (split, fold, sample), so two choices
    made with the same seed over the same key are still independent.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *exprs)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def account_sizes(df: DataFrame, key: str = "account_id") -> DataFrame:
    """Rows per account (partial aggregation before the shuffle, so a hot account costs one row per task)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def split_accounts(df: DataFrame, train_fraction: float = 0.8, seed: int = 96, key: str = "account_id") -> DataFrame:
    """One row per account with ``split`` 'train' for exactly ``floor(train_fraction * n)`` accounts.

    Accounts are ordered by a seeded hash of their id and the first ones in that
    order go to train. The order is global but computed with bounded tasks
    (see :func:`offerlens.operators.ordering.global_rank`); only the account count
    reaches the Spark driver.
    """
    sizes = account_sizes(df, key).withColumn("_draw", uniform_draw([key], seed, "split"))
    ranked = global_rank(sizes, "_draw", [key], rank_name="_rank")
    n_train = F.floor(F.col("n_total") * F.lit(float(train_fraction)))
    return ranked.select(
        key,
        F.when(F.col("_rank") <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def in_train(accounts: DataFrame, seed: int = 96, key: str = "account_id") -> Column:
    """Whether a row's account is on the train side of ``accounts``, as made by :func:`split_accounts` with the same seed.

    The train accounts are the first ones in the order of their draws, so the last of them tells the side of every row without a join.
    """
    draw = uniform_draw([key], seed, "split")
    last = accounts.filter(F.col("split") == "train").agg(F.max(F.struct(draw.alias("draw"), F.col(key).alias("id"))).alias("last")).first().last
    if last is None:
        return F.lit(False)
    return (draw < F.lit(last.draw)) | ((draw == F.lit(last.draw)) & (F.col(key) <= F.lit(last.id)))


def fold_of(key: str | Column = "account_id", k: int = 5, seed: int = 96) -> Column:
    """The fold 0..k-1 of a row's account. It follows from the id alone, so rows need no join to get it."""
    return F.floor(uniform_draw([key], seed, "fold") * F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 96, key: str = "account_id") -> DataFrame:
    """One row per account with ``fold`` in 0..k-1 drawn from a seeded hash of the id, and its row count."""
    return account_sizes(df, key).select(key, fold_of(key, k, seed).alias("fold"), F.col("n_rows").cast("long").alias("n_rows"))


def class_counts(df: DataFrame, label: str = "target_converted", weight: str | None = None) -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label: one small aggregate brought to the Spark driver.

    ``weight`` names a column that tells how many rows each one stands for.
    """
    n = F.lit(1) if weight is None else F.col(weight)
    row = df.agg(F.sum(F.when(F.col(label) == 1, n)).alias("p"), F.sum(F.when(F.col(label) == 0, n)).alias("n")).first()
    return int(row.p or 0), int(row.n or 0)


def undersample(
    df: DataFrame,
    label: str = "target_converted",
    seed: int = 96,
    draw_cols: Sequence[str] | None = None,
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Keep every positive row and each negative row with probability ``min(1, P / N)``.

    The draw hashes ``draw_cols`` (default: every column), so distinct rows draw
    independently and the result does not depend on partitioning. Kept rows are
    never repeated.
    """
    p, n = counts if counts is not None else class_counts(df, label)
    if n <= p or n == 0:
        return df
    share = p / n
    cols = list(draw_cols) if draw_cols is not None else df.columns
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (uniform_draw(cols, seed, "undersample") < F.lit(share)))
    return df.filter(keep)
