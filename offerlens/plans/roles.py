"""Modelling-column jobs: roles from the registry, numeric candidates, the gender code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import encoding
from offerlens.plans.stages import INTERIM_TABLE_SQL, Sources, interim_rows, processed_rows


def modelling_columns_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry entry's role, output name and whether modelling keeps it."""
    return encoding.resolve_roles(Sources(spark, tables_dir).feature_roles)


MODELLING_COLUMNS_BY_ROLE_SQL = """
SELECT feature, position,
       CASE WHEN coalesce(target, false) THEN 'target'
            WHEN coalesce(auxiliar, false) OR coalesce(hard_remove, false) THEN 'dropped'
            ELSE 'predictor' END AS role,
       CASE WHEN coalesce(target, false)
                 AND position = (SELECT min(position) FROM feature_roles WHERE coalesce(target, false))
            THEN 'label' ELSE feature END AS output_name,
       NOT (NOT coalesce(target, false) AND (coalesce(auxiliar, false) OR coalesce(hard_remove, false))) AS keep
FROM feature_roles
"""


def numeric_candidate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed-table columns of int or double type eligible for importance ranking."""
    schema = processed_rows(spark, tables_dir).schema
    return encoding.numeric_candidates(spark, schema, Sources(spark, tables_dir).feature_roles)


def gender_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gender code the string encoder fits on the interim table: by frequency, ties
    alphabetical, with one extra code for null and unseen values."""
    interim = interim_rows(spark, tables_dir).select("gender")
    model = encoding.index_strings(["gender"]).fit(interim)
    labels = model.labelsArray[0]
    codes = spark.createDataFrame(
        [(g, float(i)) for i, g in enumerate(labels)] + [(None, float(len(labels)))],
        "gender string, gender_idx double",
    )
    counts = interim.groupBy("gender").agg(F.count(F.lit(1)).alias("n_rows"))
    return codes.join(counts, "gender", "left").select(
        "gender", "gender_idx", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


GENDER_INDEX_SQL = f"""
WITH c AS (SELECT gender, count(*) AS n_rows FROM ({INTERIM_TABLE_SQL}) GROUP BY gender)
SELECT gender, CAST(row_number() OVER (ORDER BY n_rows DESC, gender) - 1 AS DOUBLE) AS gender_idx, n_rows FROM c
UNION ALL SELECT NULL, CAST((SELECT count(*) FROM c) AS DOUBLE), 0
"""
