"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

Every stage takes the session, the documents that its predecessor left and the tables folder. Its result is
written to the shared checkpoint folder and read back before the next one starts, so a
lost executor never repeats an earlier stage.

Documents need ``doc_id`` and ``text``; all other columns pass through, whatever their names. Null and empty texts are
judged by the quality model like others and encode to no ids. Rows without id are
kept if they are good and clean; of rows that share an id, one stays. An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.decontaminate import find_benchmark_passages
from offerlens.llm.near_duplicates import keep_one_per_group
from offerlens.llm.quality import ACCEPT, score_quality
from offerlens.llm.substrings import remove_repeated_passages
from offerlens.llm.subwords import encode_texts
from offerlens.llm.tables import read_table, stored
from offerlens.session import broadcast_if_small


def packed(docs: DataFrame) -> DataFrame:
    """Id and text of every document, and all else in one column, so that what a stage adds cannot clash with it."""
    return docs.select(F.struct(F.lit(0), *[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")


def unpacked(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` from packed rows, some of them with new values."""
    return rows.select(*[new.get(c, F.col("text") if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scored = score_quality(packed(docs), read_table(spark, tables_dir, "labels"))
    return unpacked(scored.where(F.col("score") >= ACCEPT), docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeated_passages(packed(docs)).where("n_words = 0 or n_removed < n_words")
    if "n_chars" not in docs.columns:
        return unpacked(cut, docs)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpacked(cut, docs, n_chars=size.cast(docs.schema["n_chars"].dataType))


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = stored(find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found, 1_000_000), "doc_id", "left_anti").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_distinct),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("subword encoding", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
