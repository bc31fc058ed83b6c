"""Groups of near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Two sets of similarity s or more differ in at most k elements, where k follows
from s and their sizes. Cut the range of shingle hashes into k + 1 equal parts: at most k of
them differ, so one part holds the same shingles in both sets. The hash of each
part is a signature, and only sets with a signature in common are compared.
Parts with hardly a shingle would match by chance, so there are 2e parts more, and each set
leaves out its e smallest: 2e + 1 parts are equal, so one of them is in both.
k depends on the sizes, so signatures are made per band of sizes, and a set near
the upper end of its band also signs for the next one.

From signatures to groups, without listing all pairs of a large group:

1. Texts with equal shingle sets are one node, merged in each task before any shuffle.
2. Under every shared signature, each node is compared with one hub: the node
   that shares the most signatures. This is linear in the signatures and links most groups.
3. Only nodes that share a signature and are still in different groups are then
   compared with each other, after a 256-bit parity sketch and 64 counts have shown that they
   can be similar enough (neither overstates the difference). This finds every remaining link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.components import components
from offerlens.llm.runs import shared_by_owners
from offerlens.llm.tables import read_table, stored, stored_alone
from offerlens.llm.words import _spans, mix, portions, slices
from offerlens.session import broadcast_if_small

BAND = 1.3  # upper over lower size of a band, at least

_SETS = "doc long, node long, size int"
_SKETCH = ["p0", "p1", "p2", "p3"]
_COUNTERS = 64  # shingle counts by hash that tell apart larger sets than the sketch does
_WIDE = 4096  # bits of the sketch that pairs are compared by before their shingles are


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for part in slices(texts, lower=True):
        hashes, _ = part.windows(words)
        short = _spans(part.hashes, part.bounds[:-1], part.bounds[1:], 0)
        for i, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
            if b - a >= words:
                yield part.first + i, np.unique(hashes[a : b - words + 1])
            else:
                yield part.first + i, short[i : i + 1] if b > a else short[:0]


def _node(shingles: np.ndarray) -> int:
    """Identity of a shingle set: equal sets are one node."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles)) + np.add.reduce(shingles, dtype=np.uint64)[None] + np.uint64(len(shingles)))[0].view(np.int64))


def _signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, for its band of sizes and, where partners may be in it, the next."""
    size = len(shingles)
    step = max(BAND, 100 / percent)  # so that partners are at most one band away
    band = int(math.log(size) / math.log(step) + 1e-9)
    out = []
    while True:
        low, high = math.ceil(step**band - 1e-9), math.ceil(step ** (band + 1) - 1e-9) - 1
        if high >= size or low > size:
            differ = 2 * high * (100 - percent) // (100 + percent)
            spare = differ // 8
            parts = differ + 1 + 2 * spare
            edges = np.searchsorted(shingles, (np.arange(parts + 1, dtype=np.float64) / parts * 2.0**64)[1:-1].astype(np.uint64))
            sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
            bounds = np.r_[0, edges, size]
            signed = mix(sums[bounds[1:]] - sums[bounds[:-1]] + (np.arange(parts, dtype=np.uint64) << np.uint64(16)) + np.uint64(band + 1))
            out.append(signed[np.argpartition(np.diff(bounds), spare)[spare:]] if spare else signed)
            if low > size or size * 100 // percent <= high:
                return np.concatenate(out)
        band += 1


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Node and set size of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [(_node(s) if len(s) else None, len(s)) for _, s in _shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int32())], names=["doc", "node", "size"]
            )

    return scan


def _signed(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(signature, node) rows; a set that a task has seen before is left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions(batches):
            nodes, signatures = [], []
            for _, shingles in _shingle_sets(batch.column(0), words):
                if len(shingles) and (node := _node(shingles)) not in seen:
                    seen.add(node)
                    nodes.append(node)
                    signatures.append(_signatures(shingles, percent))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), [len(s) for s in signatures]))],
                    names=["signature", "node"],
                )

    return scan


def _sketched(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles of every document and, in 256 bits, the parity of how many fall on each bit."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [s for _, s in _shingle_sets(batch.column(1), words)]
            parity = np.array([np.packbits(np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256).astype(np.uint8) & 1) for s in sets])
            bits = parity.reshape(len(sets), 32).view(np.int64)
            counts = [np.minimum(np.bincount((s >> np.uint64(32)).astype(np.int64) % _COUNTERS, minlength=_COUNTERS), 127).astype(np.int8) for s in sets]
            wide = [np.packbits((np.bincount((s & np.uint64(_WIDE - 1)).astype(np.int64), minlength=_WIDE) & 1).astype(bool)).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int8())), *(pa.array(bits[:, i].copy()) for i in range(4))],
                names=["node", "shingles", "wide", "counts", *_SKETCH],
            )

    return scan


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, compared in whole numbers."""
    side = lambda node, what, name: sets.select(F.col("node").alias(node), F.col(what).alias(name), F.col("size").alias(f"{name}_size"))
    differ = F.expr("aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (n, m) -> n + m)")
    near = pairs.join(side("a", "wide", "x"), "a").join(side("b", "wide", "y"), "b")
    near = stored(near.where((100 + percent) * differ <= (100 - percent) * (F.col("x_size") + F.col("y_size"))).select("a", "b"), "near-pairs")
    both = F.size(F.array_intersect("x", "y"))
    return (
        near.join(side("a", "shingles", "x"), "a")
        .join(side("b", "shingles", "y"), "b")
        .where(100 * both >= percent * (F.col("x_size") + F.col("y_size") - both))
        .select("a", "b")
    )


def _may_be_similar(percent: int) -> str:
    """Condition on sizes and sketches of l and r that every similar pair meets."""
    differ = " + ".join(f"bit_count(l.{p} ^ r.{p})" for p in _SKETCH)
    return (
        f"100 * least(l.size, r.size) >= {percent} * greatest(l.size, r.size)"
        f" and {100 + percent} * ({differ}) <= {100 - percent} * (l.size + r.size)"
    )


def _counts_agree(percent: int) -> str:
    """A closer condition of the same kind on the counts of l and r, which stays sharp for long texts."""
    differ = "aggregate(zip_with(l.counts, r.counts, (p, q) -> abs(p - q)), 0, (n, m) -> n + m)"
    return f"{100 + percent} * {differ} <= {100 - percent} * (l.size + r.size)"


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than blanks, A-Z lower-cased; a text of fewer than
    ``words`` words is one shingle. Returns ``doc_id``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest id reachable over links, one row per input row. Texts
    that are null or have no words link with nothing. A row without id is left out of the links
    and has a null component. Rows that share an id are one document.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body"))
    members = stored(keyed.mapInArrow(_sets(words), _SETS), "shingle-sets")
    known = members.where("doc is not null and node is not null")
    shared = stored(
        keyed.where("doc is not null")
        .select("body")
        .mapInArrow(_signed(words, percent), "signature long, node long")
        .repartition("signature")
        .sortWithinPartitions("signature", "node")
        .mapInArrow(shared_by_owners("signature", "node"), "signature long, node long")
        .distinct(),
        "signatures",
    )
    weights = shared.groupBy("node").agg(F.count("*").alias("weight"))
    wanted = known.groupBy("node").agg(F.min("doc").alias("doc"), F.first("size").alias("size")).join(weights, "node")
    wanted = stored(wanted, "candidates")
    bodies = keyed.join(broadcast_if_small(wanted.select("doc", "node"), 1_000_000), "doc").select("node", "body")
    sketches = bodies.mapInArrow(_sketched(words), "node long, shingles array<long>, wide array<long>, counts array<tinyint>, p0 long, p1 long, p2 long, p3 long")
    sets = stored(wanted.join(sketches, "node"), "candidate-sets")
    facts = sets.drop("shingles", "wide", "counts", "doc")

    rows = stored(shared.join(facts, "node"), "signature-rows")
    hubs = rows.groupBy("signature").agg(F.max(F.struct("weight", "node", "size", *_SKETCH)).alias("r"))
    stars = rows.alias("l").join(hubs, "signature").where("l.node <> r.node").where(_may_be_similar(percent))
    stars = stars.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()
    links = stored(_similar(stars, sets, percent), "links")

    grouped = rows.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_ones = grouped.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("signature")
    rest = stored(grouped.join(open_ones, "signature").join(sets.select("node", "counts"), "node"), "open-signatures")
    across = rest.alias("l").join(rest.alias("r"), "signature").where(f"l.node < r.node and l.root <> r.root and {_may_be_similar(percent)} and {_counts_agree(percent)}")
    across = across.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    links = links.union(_similar(across, sets, percent))

    # Rows that share an id tie their nodes together.
    twice = known.groupBy("doc").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    more = known.join(twice.select("doc", "a"), "doc").select("a", F.col("node").alias("b"))
    roots = components(links.union(more))
    placed = stored(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "members")
    least = stored(placed.where("doc is not null and root is not null").groupBy("root").agg(F.min("doc").alias("least")), "groups")
    return placed.join(least, "root", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("least", "doc")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that nearly repeat a document of a smaller id, directly or over others.

    Of rows that share an id, one stays. Rows without id stay.
    """
    groups = stored_alone(lambda: near_duplicate_groups(docs, words, percent, id_col, text_col), "duplicate-groups")
    repeats = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(broadcast_if_small(repeats, 1_000_000), id_col, "left_anti")
    twice = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(id_col))
    if twice.isEmpty():
        return kept
    return kept.join(twice, id_col, "left_anti").union(kept.join(twice, id_col, "left_semi").dropDuplicates([id_col]))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths or more of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"), words=3, percent=90)
