"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into a code of one bit per dimension. The code
is cut into 8-bit pieces, each with an index of its own. Two codes within ``radius`` bits of each
other must agree in one piece up to ``radius // pieces`` bits, so probing those buckets of
every index retrieves all of them. The original vectors then give the exact order.

All vectors are indexed, in shards of a bounded size chosen by the hash of their id; blocks of
queries visit every shard, and each visit returns only its nearest few.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table, stored

SHARD_ROWS = 8192
QUERY_ROWS = 4096
SAMPLE_ROWS = 4096  # vectors the rotation is learned from

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_FOUND = "query_id long, vec_id long, score double"


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Rotation that brings unit vectors closest to the corners of a cube (iterative quantisation)."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(units.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(units.T @ np.sign(units @ turn))
        turn = left @ right
    return turn


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy().astype(np.float64).reshape(-1, dims) if column.num_chunks else np.zeros((0, dims))


def _search(turn: np.ndarray, k: int, radius: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    dims = len(turn)

    def codes(x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ turn > 0, axis=1)

    def visit(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(shard):
            ids, vectors = shard["id"].to_numpy(), _matrix(shard["vector"], dims)
            code = codes(vectors)
            pieces = code.shape[1]
            near = _BITS[np.arange(256)[:, None] ^ np.arange(256)] <= radius // pieces
            # Per piece and value: the rows, as bits, in all buckets that a query with this value probes.
            reach = []
            for p in range(pieces):
                bucket = np.packbits(code[:, p] == np.arange(256)[:, None], axis=1)
                reach.append(np.array([np.bitwise_or.reduce(bucket[n]) for n in near]))
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            asked = _matrix(queries["vector"], dims)
            for q, x, c in zip(queries["id"].to_numpy(), asked, codes(asked)):
                probed = np.bitwise_or.reduce([reach[p][c[p]] for p in range(pieces)])
                rows = np.flatnonzero(np.unpackbits(probed, count=len(ids)))
                rows = rows[(_BITS[code[rows] ^ c].sum(axis=1) <= radius) & (ids[rows] != q)]
                score = (vectors[rows] * x).sum(axis=1) / (norms[rows] * np.sqrt((x * x).sum()))
                if len(rows) > k:  # all that tie with the k-th stay for the order by id
                    best = score >= np.partition(score, -k)[-k]
                    rows, score = rows[best], score[best]
                first = np.lexsort((ids[rows], -score))[:k]
                found.append((np.full(len(first), q), ids[rows][first], score[first]))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*found))})

    return visit


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, radius: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors of largest cosine among those whose code lies within ``radius``
    bits (default: just under half of all bits), nearest first and ties to the smaller id:
    ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query's own id is no candidate. Vectors that are null, zero, hold null or non-finite
    components, or differ in length from most others take no part, nor do null ids. A query that
    finds fewer than ``k`` within the radius is searched again among all vectors.
    """
    numbers = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda d: d.where(F.col(id_col).isNotNull() & numbers & F.exists(vector_col, lambda x: x != 0)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    known, asked = clean(vectors), clean(queries)
    sizes = known.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, rows = sizes
    known, asked = (d.where(F.size("vector") == dims) for d in (known, asked))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    turn = learn_rotation(np.array([r["vector"] for r in sample], np.float64))
    pieces = math.ceil(dims / 8)
    radius = radius if radius is not None else pieces * max(0, dims // 2 // pieces) - 1

    def search(questions: DataFrame, within: int) -> DataFrame:
        shards, blocks = math.ceil(rows / SHARD_ROWS), max(1, math.ceil(questions.count() / QUERY_ROWS))
        place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        index = known.select("*", place(shards, 1).alias("shard"), every(blocks).alias("block"))
        visits = questions.select("*", place(blocks, 2).alias("block"), every(shards).alias("shard"))
        by = ["shard", "block"]
        found = visits.groupBy(*by).cogroup(index.groupBy(*by)).applyInArrow(_search(turn, k, within), _FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    near = stored(search(asked, radius), "neighbours")
    full = near.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1))
    short = stored(asked.join(full, asked["id"] == full["query_id"], "left_anti"), "short-queries")
    if short.isEmpty():
        return near
    return near.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(search(short, 8 * pieces * pieces))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
