"""Document quality by Naive Bayes support vectors.

Each text is a set of n-grams: its words, runs of up to three word shapes (letter case,
digits, symbols at the edges, length, repeats of the word before), and how much of a stretch repeats earlier
text. An n-gram's indicator is scaled by the log ratio of its frequency in good and bad texts, and a
linear hinge-loss model is fitted on the scaled indicators by dual coordinate descent. A sigmoid
turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.llm.linear import fit_hinge, fit_sigmoid, rows_of
from offerlens.llm.tables import read_table, stored
from offerlens.llm.words import Slice, mix, slices
from offerlens.session import broadcast_if_small

BITS = 18  # n-grams are hashed to 2**18 indicators
TRAINING_ROWS = 6000  # labelled texts the model is fitted on, at most
ACCEPT = 0.3  # lowest score of an accepted document

_KIND = np.full(256, 3, np.uint64)  # 0 other symbols, 1 digits, 2 capitals, 3 small letters and all beyond ASCII
_KIND[:128] = 0
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 1, 2, 3
_KIND[[ord(c) for c in ".,;:?"]] = 4
_KIND[ord("!")], _KIND[ord("|")] = 5, 6
_KIND[[ord(c) for c in "#$%&*"]] = 7


def _shapes(part: Slice) -> np.ndarray:
    first, last = part.starts, part.ends - 1
    again = np.r_[False, part.hashes[1:] == part.hashes[:-1]].astype(np.uint64)
    length = (np.minimum(part.ends - part.starts, 15) // 5).astype(np.uint64)
    shape = length << np.uint64(13) | again << np.uint64(12)
    for k, at in enumerate((first, np.minimum(first + 1, last), last, np.maximum(last - 1, first))):
        shape |= _KIND[part.data[at]] << np.uint64(3 * k)
    return shape + np.uint64(1)


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Positions, below 2**BITS, of the n-grams that occur in each text."""
    step = np.uint64(65537)
    for part in slices(texts):
        if not len(part.hashes):
            yield from (np.zeros(0, np.int64) for _ in part.bounds[1:])
            continue
        shapes, (fours, _) = _shapes(part), part.windows(4)
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
            one = shapes[a:b]
            two = one[1:] * step + one[:-1]
            grams = [part.hashes[a:b], one, two, two[1:] * step + one[:-2]]
            if b - a >= 4:
                own = fours[a : b - 3]
                repeat = np.ones(len(own), np.int64)
                repeat[np.unique(own, return_index=True)[1]] = 0
                sums = np.r_[0, np.cumsum(repeat)]
                grams += [(sums[n:] - sums[:-n] + (n << 40)).astype(np.uint64) for n in (1, 4, 16) if len(own) >= n]
            yield np.unique(mix(np.concatenate(grams)) >> np.uint64(64 - BITS)).astype(np.int64)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.astype(np.int32) for x in indicators(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["label", "grams"])


def train(labelled: DataFrame) -> tuple[np.ndarray, float, float, float]:
    """Fit the model on rows of (label 0 or 1, text): weight per n-gram, bias, and the sigmoid's slope and offset.

    The rows come to the driver as n-gram positions, so callers bound their number. With one
    class only, or none, every text gets the score of that class (or 1/2).
    """
    rows = labelled.mapInArrow(_gathered, "label int, grams array<int>").toArrow()
    labels, grams = rows["label"].to_numpy().astype(np.int64), rows_of(rows["grams"])
    size = 1 << BITS
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(size, np.float32), 0.0, 0.0, (0.0 if not len(labels) else 5.0 * (2 * int(labels[0]) - 1))
    counts = np.ones((2, size))
    for label, found in zip(labels, grams):
        counts[label][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [(g, ratio[g] / np.sqrt(max(1, len(g)))) for g in grams]
    weights = fit_hinge(scaled, np.where(labels > 0, 1.0, -1.0), size, np.ones(len(labels)))
    margins = np.array([weights[g] @ v + weights[-1] for g, v in scaled])
    slope, offset = fit_sigmoid(margins, labels)
    return (weights[:-1] * ratio).astype(np.float32), float(weights[-1]), slope, offset


def _scorer(model: tuple, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights, bias, slope, offset = model

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([weights[g].sum(dtype=np.float64) / np.sqrt(max(1, len(g))) + bias for g in indicators(batch.column(text))])
            scores = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return scan


def score_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score``, the likelihood that ``quality`` would be 1, to every document.

    ``labels`` has the id and ``quality`` (0 or 1; null is unknown). At most ``rows`` labelled
    documents, chosen by the hash of their id, train the model. Null and empty texts have no n-grams and get the
    score that the bias gives. An input column named ``score`` is replaced.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
    chosen = stored(known.orderBy(F.xxhash64("id"), "id", "label").limit(rows), "quality-labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(broadcast_if_small(chosen), "id")
    model = train(texts.orderBy("id", "label", F.xxhash64("body")).select("label", "body").limit(rows))
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() != "score"])
    at = [c.lower() for c in kept.columns].index(text_col.lower())
    return kept.mapInArrow(_scorer(model, at), StructType(list(kept.schema)).add("score", "double"))


def held_out(share: int) -> Column:
    """Whether a document is kept from training: one in ``share``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is kept from training, to measure by."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5))
    return score_quality(docs, labels).select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
