"""Column roles and encoders: resolving modelling columns from the role registry,
numeric candidates by type, string indexing and vector assembly."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET = "target_converted"
ACCOUNT = "account_id"


def _flag(c: str):
    """A registry flag with null read as false."""
    return F.coalesce(F.col(c), F.lit(False))


def resolve_roles(roles: DataFrame) -> DataFrame:
    """One row per registry entry with its role ('target', 'dropped', 'predictor'),
    output name ('label' for the first target by position) and whether it is kept.

    The registry is a small configuration table, so the window that finds the first
    target runs over a handful of rows."""
    flag = _flag
    role = (
        F.when(flag("target"), F.lit("target"))
        .when(flag("auxiliar") | flag("hard_remove"), F.lit("dropped"))
        .otherwise(F.lit("predictor"))
    )
    first_target = F.min(F.when(flag("target"), F.col("position"))).over(Window.partitionBy())
    return roles.select(
        "feature",
        "position",
        role.alias("role"),
        F.when(flag("target") & (F.col("position") == first_target), F.lit("label"))
        .otherwise(F.col("feature"))
        .alias("output_name"),
    ).withColumn("keep", F.col("role").isin("predictor", "target"))


def dropped_columns(roles: DataFrame) -> list[str]:
    """Registry names marked auxiliar or hard_remove (a small config table, collected)."""
    rows = roles.filter(
        F.coalesce(F.col("auxiliar"), F.lit(False)) | F.coalesce(F.col("hard_remove"), F.lit(False))
    ).select("feature").collect()
    return [r.feature for r in rows]


def registry_names(roles: DataFrame) -> list[str]:
    return [r.feature for r in roles.select("feature").collect()]


def numeric_candidates(
    spark: SparkSession,
    schema: T.StructType,
    roles: DataFrame,
    types: tuple[type, ...] = (T.IntegerType, T.DoubleType),
    exclude: tuple[str, ...] = (TARGET, ACCOUNT),
) -> DataFrame:
    """Columns of ``schema`` eligible for importance ranking: of the given types, not
    excluded, listed in the registry and not marked auxiliar or hard_remove.

    Only the schema and the registry are read; no table data.
    """
    cols = [
        (f.name, f.dataType.simpleString(), i + 1)
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, types) and f.name not in exclude
    ]
    cand = spark.createDataFrame(cols, "column_name string, spark_type string, position int")
    ok = roles.filter(
        ~(F.coalesce(F.col("auxiliar"), F.lit(False)) | F.coalesce(F.col("hard_remove"), F.lit(False)))
    ).select(F.col("feature").alias("column_name"))
    return cand.join(ok, "column_name", "left_semi").orderBy("position")


def index_strings(columns: list[str]) -> StringIndexer:
    """Indexer for string columns: most frequent value 0, ties alphabetical; null or
    unseen values take the next index."""
    return StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}_idx" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def encoder_pipeline(df: DataFrame, features: list[str], output: str = "features") -> Pipeline:
    """Index the string features, then assemble all features in the given order.

    A null in a feature makes the assembler fail (``handleInvalid='error'``).
    """
    strings = [c for c in features if isinstance(df.schema[c].dataType, T.StringType)]
    stages = []
    if strings:
        stages.append(index_strings(strings))
    inputs = [f"{c}_idx" if c in strings else c for c in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


def assembled_names(model: PipelineModel) -> list[str]:
    """Feature names in the order the fitted assembler packs them."""
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][-1]
    return [c[:-4] if c.endswith("_idx") else c for c in assembler.getInputCols()]
