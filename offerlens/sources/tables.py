"""Scans and sinks.

Raw sources are read with declared schemas, the nested payload included, from
Parquet (the default) or from JSON as the raw archive ships it. Stage tables are
written as Parquet, one folder per version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from offerlens.schemas import SOURCES
from offerlens.session import list_names, remove_own, write_text

KEPT_VERSIONS = 3

_written: list[tuple[str, str]] = []  # versions of stage tables that this process has written


def source_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw source inside a tables folder: ``<dir>/<name>.<fmt>``."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source (offers, profiles, account_events, ...) with its declared schema."""
    schema = SOURCES[name]
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(source_path(tables_dir, name, "json"))
    return reader.parquet(source_path(tables_dir, name, fmt))


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines with a declared schema; a line holding a JSON array gives one row per element."""
    return spark.read.schema(schema).json(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stage table written by :func:`write_stage`."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1].partition('.')[2]}" if versions else path)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a stage table as Parquet, in place of an earlier version at ``path``.

    Each version has a folder of its own below ``path``. Once it is whole, an empty file in ``_versions`` makes it the
    current one, in a single step: readers see the earlier table or the new one, never parts of either. A table may thus
    be computed from its own earlier version.

    The ``KEPT_VERSIONS`` newest versions stay, for readers that have begun. Of older ones, those written by this process are
    removed; what other runs wrote is theirs to remove.
    """
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{folder}")
    versions = _versions(spark, path)
    number = int(versions[-1].partition(".")[0]) + 1 if versions else 1
    name = f"{number:012d}.{folder}"
    write_text(spark, f"{path}/_versions/{name}", "")
    _written.append((path, name))
    for old in [*versions, name][:-KEPT_VERSIONS]:
        if (path, old) in _written:
            _written.remove((path, old))
            remove_own(spark, f"{path}/_versions/{old}")
            remove_own(spark, f"{path}/{old.partition('.')[2]}")
    return path


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions of a stage table, oldest first."""
    return sorted(n for n in list_names(spark, f"{path}/_versions") if not n.startswith("."))
