"""Landing-zone jobs over the ``landing_files`` listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans.stages import Sources
from offerlens.sources import landing


def list_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON file below the landing root, as relative paths with base names and sizes."""
    return landing.json_files(Sources(spark, tables_dir).landing_files)


LIST_JSON_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length FROM landing_files WHERE suffix(path, '.json')
"""


def locate_raw_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the three expected raw datasets the landing zone holds, by exact base name."""
    return landing.check_manifest(spark, Sources(spark, tables_dir).landing_files)


LOCATE_RAW_INPUTS_SQL = """
WITH e(dataset) AS (VALUES ('offers.json'), ('profile.json'), ('transactions.json')),
     f AS (SELECT regexp_extract(path, '[^/]*$') AS dataset, path FROM landing_files)
SELECT e.dataset, count(f.path) AS n_found, min(f.path) AS first_path, count(f.path) = 0 AS missing
FROM e LEFT JOIN f ON e.dataset = f.dataset GROUP BY e.dataset
"""
