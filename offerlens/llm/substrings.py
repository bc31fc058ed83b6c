"""Removal of long passages that an earlier document already has, by level-wise doubling.

A passage of ``window`` words can only repeat if both its halves repeat. So the
first level looks for repeats at half the length, and only the windows around
those are extended to the full length:

1. Half-length windows, of which one is kept in each stretch of text: the one with the
   smallest hash among all halves of a full window. Equal full windows keep
   equal halves, so no repeat is missed, and a thirteenth of the windows is compared.
2. Full windows that contain a half found in two documents. Those that also
   start in a document with a smaller id are marked, and every word they cover goes.

A longer repeated passage is the union of its windows, so no level beyond the
full length is needed. Both levels stream over rows sorted by window hash: a
passage shared by a third of all documents passes through a task without being gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.runs import after_first_owner, settle, shared_by_owners
from offerlens.llm.tables import read_table, stored
from offerlens.llm.words import portions, sliding, slices

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
_HALVES = "half long, doc long, body int, at int, decided boolean"
_WINDOWS = "full long, proof long, doc long, body int, at int, decided boolean"


def _settled(parts: list[list[np.ndarray]], names: list[str], keys: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """One batch of the rows found in a batch of texts, with what they settle among themselves."""
    if parts:
        columns = [np.concatenate(c) for c in zip(*parts)]
        rows, decided = settle(columns[:keys], columns[keys], later_only)
        yield pa.RecordBatch.from_arrays([*(pa.array(c[rows]) for c in columns), pa.array(decided)], names=[*names, "decided"])


def _dealt(key: str) -> Column:
    """Undecided rows meet by key; decided ones only need spreading."""
    return F.when(F.col("decided"), F.xxhash64("doc", "at")).otherwise(F.col(key))


def _halves(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The half-length windows that stand for the full windows around them."""
    half = (window + 1) // 2
    among = window - half + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            docs, bodies = (batch.column(i).to_numpy() for i in (0, 1))
            found = []
            for part in slices(batch.column(2)):
                hashes, inside = part.windows(half)
                _, whole = part.windows(window)
                if not whole.any():
                    continue
                least = np.where(whole, sliding(np.where(inside, hashes, _TOP), among, np.minimum), np.uint64(0))
                pad = np.zeros(among - 1, np.uint64)
                at = np.flatnonzero((sliding(np.r_[pad, least, pad], among, np.maximum) == hashes) & inside)
                texts = part.texts()[at]
                place = (at - part.bounds[texts - part.first]).astype(np.int32)
                found.append([hashes[at].view(np.int64), docs[texts], bodies[texts], place])
            yield from _settled(found, ["half", "doc", "body", "at"], 1, later_only=False)

    return scan


def _extended(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Full windows that hold one of the repeated halves listed in column ``spots``."""
    slack = window - (window + 1) // 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            docs, bodies = (batch.column(i).to_numpy() for i in (0, 1))
            lists = batch.column(3)
            found = []
            spots, ends = lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            for part in slices(batch.column(2)):
                hashes, whole = part.windows(window)
                if not whole.any():
                    continue
                rows = np.arange(part.first, part.first + len(part.bounds) - 1)
                own = spots[ends[rows[0]] : ends[rows[-1] + 1]]
                begin = np.repeat(part.bounds[:-1], np.diff(ends[rows[0] : rows[-1] + 2]))
                marks = np.zeros(len(part.hashes) + 1, np.int64)
                np.add.at(marks, begin + np.maximum(own - slack, 0), 1)
                np.add.at(marks, begin + own + 1, -1)
                at = np.flatnonzero(whole & (np.cumsum(marks)[: len(whole)] > 0))
                texts = part.texts()[at]
                proofs, _ = part.windows(window, 1)
                place = (at - part.bounds[texts - part.first]).astype(np.int32)
                found.append([hashes[at].view(np.int64), proofs[at].view(np.int64), docs[texts], bodies[texts], place])
            yield from _settled(found, ["full", "proof", "doc", "body", "at"], 2, later_only=True)

    return scan


def _without(window: int, text: int, cuts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace column ``text`` by what the windows starting at the words in ``cuts`` leave of it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lists = batch.column(cuts).fill_null([])
            starts, ends = lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            texts, words, removed = [], np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for part in slices(batch.column(text)):
                for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
                    row = part.first + i
                    words[row] = b - a
                    own = starts[ends[row] : ends[row + 1]]
                    if not len(own):
                        texts.append(None)
                        continue
                    marks = np.bincount(own, minlength=b - a + window) - np.bincount(own + window, minlength=b - a + window)[: b - a + window]
                    gone = np.cumsum(marks)[: b - a] > 0
                    removed[row] = gone.sum()
                    # A kept stretch runs up to the next word, so the blanks after it stay.
                    edges = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
                    begins = np.r_[part.starts[a:b], part.ends[b - 1]]
                    texts.append(b"".join(part.data[begins[x] : begins[y]].tobytes() for x, y in zip(edges[::2], edges[1::2])).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:cuts], pa.array(texts, pa.string()), pa.array(words), pa.array(removed)],
                names=[*batch.schema.names[:cuts], "left", "words", "removed"],
            )

    return scan


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from every text the words covered by a ``window``-word sequence that also starts in
    a document with a smaller id.

    Words are runs of characters other than blanks. Returns the columns of ``docs`` with the
    text shortened (untouched texts stay as they are, byte for byte), then ``n_words`` (before)
    and ``n_removed``; input columns of these two names are replaced. A null text stays
    null and has no words. A row without id has no place in the order: it keeps its text and
    takes none from others. Repeated ids count as one document, so they do not shorten each other.
    """
    keys = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("body"), F.col(text_col).alias("words"))
    known = keys.where("doc is not null and words is not null")
    halves = (
        known.mapInArrow(_halves(window), _HALVES)
        .repartition(_dealt("half"))
        .sortWithinPartitions("half", "doc")
        .mapInArrow(shared_by_owners("half", "doc"), _HALVES)
    )
    spots = halves.groupBy("doc", "body").agg(F.collect_list("at").alias("spots"))
    repeats = (
        known.join(spots, ["doc", "body"])
        .select("doc", "body", "words", "spots")
        .mapInArrow(_extended(window), _WINDOWS)
        .repartition(_dealt("full"))
        .sortWithinPartitions("full", "proof", "doc")
        .mapInArrow(after_first_owner(["full", "proof"], "doc"), _WINDOWS)
    )
    cuts = stored(repeats.groupBy("doc", "body").agg(F.collect_list("at").alias("cuts")), "passages")
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != text_col])  # the text travels once
    rows = docs.select(others.alias("row"), F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("body"), F.col(text_col).alias("words"))
    joined = rows.join(cuts, ["doc", "body"], "left").select("row", "words", "cuts")
    schema = joined.select("row", "words").schema.add("left", "string").add("n_words", "long").add("n_removed", "long")
    schema.fields[1].name = schema.names[1] = "before"
    done = joined.mapInArrow(_renamed(_without(window, 1, 2), schema.names), schema)
    new = {"n_words", "n_removed"}
    columns = [
        F.coalesce("left", "before").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new
    ]
    return done.select(*columns, "n_words", "n_removed")


def _renamed(scan: Callable, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: (pa.RecordBatch.from_arrays(b.columns, names=names) for b in scan(batches))


def passage_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a 50-word passage of an earlier document, and a
    SHA-256 of the words that stay, joined by single spaces."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
