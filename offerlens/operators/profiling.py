"""Data-profiling aggregates: shapes, null and distinct counts, frequency tables,
grouped summaries and conversion rates.

Each is one aggregation (with Spark's partial, map-side step) rather than one
job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.columns import rate_half_up


def shape_audit(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, columns, distinct rows (nulls equal to nulls) and duplicate rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_distinct_rows",
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct_rows")).cast("long").alias("n_duplicate_rows"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``(column_name, n_null, n_rows)``, from a single aggregate."""
    cols = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(cols)])
    )
    return wide.select(stacked.alias("s"), "n_rows").select(
        "s.column_name", F.col("s.n_null").cast("long").alias("n_null"), F.col("n_rows").cast("long")
    )


def distinct_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, a null counting as one more value."""
    cols = list(columns or df.columns)
    wide = df.agg(
        *[
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"_d{i}")
            for i, c in enumerate(cols)
        ]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(cols)])
    )
    return wide.select(stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"),
        "s.column_name",
        F.coalesce(F.col("s.n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )


def value_counts(df: DataFrame, col: str, count_name: str = "n", ascending: bool = False) -> DataFrame:
    """Frequency table of one column, nulls as their own value, ordered by count."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    order = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    return counts.orderBy(order, F.col(col).asc_nulls_first())


def with_share(df: DataFrame, count_col: str, share_name: str = "share") -> DataFrame:
    """Add ``count / total`` over a small, already aggregated frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_name, F.col(count_col) / total)


def describe_by_group(df: DataFrame, group: str, numeric: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Per group: row count and min, mean and max of each numeric column (non-null values)."""
    names = list(names or numeric)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c, n in zip(numeric, names):
        aggs += [F.min(c).alias(f"min_{n}"), F.avg(c).alias(f"mean_{n}"), F.max(c).alias(f"max_{n}")]
    return df.groupBy(group).agg(*aggs)


def rate_by(df: DataFrame, key: str | object, label: str = "target_converted", places: int = 3) -> DataFrame:
    """Per key: rows and the mean of a 0/1 label rounded half up from the exact counts."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(label).alias("_pos"))
    return g.withColumn("conversion_rate", rate_half_up("_pos", "n_rows", places)).drop("_pos")


def conversion_pivot(df: DataFrame, key: str = "gender", label: str = "target_converted", places: int = 3) -> DataFrame:
    """Per key: not converted, converted (0 when absent) and the rounded conversion rate.

    The pivot values are given, so Spark runs no job to discover them.
    """
    p = df.groupBy(key).pivot(label, [0, 1]).count().na.fill(0, ["0", "1"])
    p = p.select(
        key, F.col("0").cast("long").alias("not_converted"), F.col("1").cast("long").alias("converted")
    )
    return p.withColumn(
        "conversion_rate",
        rate_half_up("converted", F.col("converted") + F.col("not_converted"), places),
    )


def feature_stats(df: DataFrame, label: str, features: Sequence[str], places: int = 4) -> DataFrame:
    """Per feature and class: mean, sample standard deviation (rounded) and row count."""
    long_form = df.select(
        F.col(label).alias(label),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
        ).alias("s"),
    ).select("s.feature", label, "s.x")
    return long_form.groupBy("feature", label).agg(
        F.round(F.avg("x"), places).alias("mean"),
        F.round(F.stddev_samp("x"), places).alias("stddev"),
        F.count(F.lit(1)).alias("n_rows"),
    )
