"""Language of a text by hierarchical discrimination.

A text is the relative frequency of its letter sequences of one to three bytes. One linear support
vector machine per language family picks the family. Within it, one machine per
pair of languages votes, so close relatives are told apart by what separates those two alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.llm.linear import fit_hinge, fit_sigmoid, rows_of
from offerlens.llm.tables import read_table, stored
from offerlens.llm.words import SLICE_BYTES, mix, text_bytes
from offerlens.session import broadcast_if_small

#: Family of a language code; a language that is not listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(("en", "de", "nl", "sv", "da", "no", "is"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ro", "ca", "gl"), "romance"),
    **dict.fromkeys(("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"), "slavic"),
}
SIZE = 1 << 13
ROWS_PER_LANGUAGE = 1200  # texts the machines are fitted on, at most
BUCKET_BITS = 10  # leading bits of an id's hash that name its range
UNKNOWN = "und"

_LETTER = np.zeros(256, np.uint64)  # everything but letters is one separator
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """Square roots of the letter sequences' relative frequencies, of unit length, a slice of texts at a time."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    shift = np.uint64(64 - SIZE.bit_length() + 1)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, min(row + 512, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1))
        letters = np.r_[_LETTER[data[bounds[row] : bounds[stop]]], np.zeros(2, np.uint64)]
        one, two = letters[:-2], letters[:-2] | letters[1:-1] << np.uint64(8)
        codes = [(mix(g + np.uint64(k << 32)) >> shift).astype(np.int64) for k, g in enumerate((one, two, two | letters[2:] << np.uint64(16)))]
        out = np.zeros((stop - row, SIZE), np.float32)
        for i in range(stop - row):
            a, b = bounds[row + i] - bounds[row], bounds[row + i + 1] - bounds[row]
            for k, code in enumerate(codes):
                if b - a > k:
                    out[i] += np.bincount(code[a : b - k], minlength=SIZE)
        out = np.sqrt(out)
        yield out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1e-9)
        row = stop


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(at := np.flatnonzero(r).astype(np.int32), r[at]) for part in frequencies(batch.column(1)) for r in part]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([a for a, _ in rows], pa.list_(pa.int32())), pa.array([v for _, v in rows], pa.list_(pa.float32()))], names=["lang", "at", "value"]
        )


class Tree:
    """Families, their languages, and the machines that choose among them."""

    def __init__(self, langs: list[str], rows: list[tuple[np.ndarray, np.ndarray]]):
        self.langs = sorted(set(langs))
        own = np.array(langs)
        family = np.array([FAMILIES.get(x, x) for x in langs])
        self.families = sorted(set(family))
        self.machines, self.curves = [], []

        def machine(chosen: np.ndarray, yes: np.ndarray) -> int:
            picked = [rows[i] for i in chosen]
            good = yes[chosen]
            costs = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(chosen)
            weights = fit_hinge(picked, np.where(good, 1.0, -1.0), SIZE, costs * 10)
            self.machines.append(weights.astype(np.float32))
            self.curves.append(fit_sigmoid(np.array([weights[a] @ v + weights[-1] for a, v in picked]), good.astype(np.int64)))
            return len(self.machines) - 1

        every = np.arange(len(langs))
        self.by_family = [machine(every, family == f) for f in self.families] if len(self.families) > 1 else []
        self.members = {f: [x for x in self.langs if FAMILIES.get(x, x) == f] for f in self.families}
        self.pairs = {
            (a, b): machine(np.flatnonzero((own == a) | (own == b)), own == a) for f in self.families for a, b in combinations(self.members[f], 2)
        }

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        if not self.machines:
            return [self.langs[0]] * len(x), np.ones(len(x))
        weights = np.array(self.machines)
        margins = x @ weights[:, :-1].T + weights[:, -1]
        slopes, offsets = np.array(self.curves).T
        likely = 1 / (1 + np.exp(-np.clip(slopes * margins + offsets, -30, 30)))
        family = likely[:, self.by_family].argmax(axis=1) if self.by_family else np.zeros(len(x), int)
        sure = likely[:, self.by_family].max(axis=1) if self.by_family else np.ones(len(x))
        names = []
        for i, f in enumerate(family):
            members = self.members[self.families[f]]
            votes = dict.fromkeys(members, 0.0)
            for a, b in combinations(members, 2):
                p = likely[i, self.pairs[a, b]]
                votes[a] += p
                votes[b] += 1 - p
            best = max(members, key=votes.__getitem__)
            names.append(best)
            sure[i] *= votes[best] / (len(members) - 1) if len(members) > 1 else 1.0
        return names, sure


def _guesser(tree: Tree | None, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = [], []
            for part in frequencies(texts) if tree else ():
                found, sure = tree.predict(part)
                names += found
                scores += sure.tolist()
            known = lettered if tree else np.zeros(len(texts), bool)
            names = [n if k else UNKNOWN for n, k in zip(names or [UNKNOWN] * len(texts), known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, scores or 0.0, 0.0))], names=[*batch.schema.names, "lang_pred", "score"]
            )

    return scan


def choose_examples(known: DataFrame, rows: int) -> DataFrame:
    """Ids of the first ``rows`` texts of each language, by the hash of their id.

    A language may have most of the texts, so they are counted by ranges of the hash first. Only the texts in
    the ranges that are needed are ranked, each range apart.
    """
    marked = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("place")).withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS))
    earlier = Window.partitionBy("lang").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = marked.groupBy("lang", "bucket").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where(F.col("before") < rows)
    ranked = marked.join(broadcast_if_small(needed.drop("count")), ["lang", "bucket"])
    position = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("place", "doc_id"))
    return ranked.withColumn("n", position + F.col("before")).where(F.col("n") <= rows).select("doc_id").distinct()


def identify_languages(docs: DataFrame, examples: DataFrame, text_col: str = "text", rows: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, judged by its whole text.

    ``examples`` has ``doc_id``, ``text`` and ``lang``; at most ``rows`` texts per language, chosen by the hash
    of their id, train the machines. A text that is null or has no letters is ``und`` with
    score 0, as is every text if there are no examples. Input columns named like the new ones are replaced.
    """
    known = examples.where("lang is not null and text is not null and doc_id is not null")
    chosen = stored(choose_examples(known, rows), "language-examples")
    sample = known.join(broadcast_if_small(chosen), "doc_id").select("lang", "text")
    found = sample.mapInArrow(_gathered, "lang string, at array<int>, value array<float>").toArrow()
    rows = list(zip(found["lang"].to_pylist(), rows_of(found["at"]), rows_of(found["value"])))
    rows.sort(key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))  # the same order however the texts were dealt out
    tree = Tree([lang for lang, _, _ in rows], [(at, value.astype(np.float64)) for _, at, value in rows]) if rows else None
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    at = [c.lower() for c in kept.columns].index(text_col.lower())
    return kept.mapInArrow(_guesser(tree, at), StructType(list(kept.schema)).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is kept from training, to measure by."""
    docs = read_table(spark, tables_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_languages(docs.select("doc_id", "text"), docs.where(~held)).select("doc_id", held.alias("held_out"), "lang_pred", "score")
