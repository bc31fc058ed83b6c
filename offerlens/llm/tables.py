"""Reading the corpus tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import new_run_dir, remove_own

_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)  # folders that a job has written on its way to a result


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, embeddings, ...) of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks that follow, and later
    plans start from a scan whose size Spark knows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``build`` gives, then remove the tables that it stored on the way, as nothing reads them any more."""
    steps: list[str] = []
    before = _STEPS.set(steps)
    try:
        df = build()
    finally:
        _STEPS.reset(before)
    result = stored(df, purpose)
    for path in steps:
        remove_own(df.sparkSession, path)
    return result
