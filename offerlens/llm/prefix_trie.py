"""Trie of the prefixes that conversations share, by van Emde Boas recursion.

Sequences of turns are cut at half depth, the halves again at half of theirs, and so on. A cut prefix gets a name: the
combined hashes of its turns, then the smallest conversation that begins with it. Once the prefixes are named, the upper trie and
the forests below a cut do not depend on each other, so the nodes of all of them are built in parallel, in one grouping.

Totals over subtrees are grafted upwards, from the smallest cuts to the largest: the totals of the trees that
hang on a prefix go to its ancestors in the upper trie. A sequence of n turns takes log n rounds and n / 2 rows in each, where
sending every node to all its ancestors would take n * n / 2 rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.tables import stored
from offerlens.operators.ordering import numbered

STRETCH = 1024  # turns whose prefixes are named in one go; longer sequences are first cut at its multiples
CHUNK = 4096  # conversation ids hashed in one go

_WORD = r"[^\x20\x09-\x0D]+"


def _named_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the name of the prefix that it ends and of the one before it.

    A name is the exclusive or of two 64-bit hashes of each turn and its place, so names of cut prefixes combine.
    """
    whole = F.md5(F.concat_ws("\0", "role", "text"))
    x, y = F.xxhash64("depth", "role", "text"), F.xxhash64("depth", whole)
    rows = turns.select("conv", "depth", "words", x.alias("x"), y.alias("y"), F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    upto = Window.partitionBy("conv", "stretch").orderBy("depth")
    inner = rows.withColumns({"a": F.bit_xor("x").over(upto), "b": F.bit_xor("y").over(upto)})
    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.groupBy("conv", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    cuts = cuts.select("conv", "stretch", F.bit_xor("x").over(before).alias("cut_a"), F.bit_xor("y").over(before).alias("cut_b")).where("stretch > 0")
    joined = inner.join(cuts, ["conv", "stretch"], "left").fillna(0, ["cut_a", "cut_b"])
    a, b = F.col("a").bitwiseXOR(F.col("cut_a")), F.col("b").bitwiseXOR(F.col("cut_b"))
    return joined.select("conv", "depth", "words", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"), b.bitwiseXOR(F.col("y")).alias("up_b"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in chunks, and the chunks of a node are hashed as they stream by, so a node may have any number of them.
    """
    chunks = (
        numbered(ends, ["node", "depth", "conv"])
        .groupBy("node", "depth", F.floor(F.col("position") / CHUNK).alias("chunk"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
        .repartition("node", "depth")
        .sortWithinPartitions("node", "depth", "chunk")
        .select("node", "depth", "ids")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (node, depth), hashlib.sha256(ids.encode())
            yield _ended(done)
        yield _ended([(*last, digest.hexdigest())] if last else [])

    return chunks.mapInArrow(scan, "node long, depth long, ends_sha256 string")


def _ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"node": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))


def _grafted(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Turn the columns ``n_leaves`` and ``saved_tokens`` of single nodes into totals of their subtrees."""
    half = 1
    while half <= deepest:
        # Trees below a cut begin at odd multiples of ``half``; the upper trie has the ``half`` levels before.
        block, place = F.floor(F.col("depth") / (2 * half)).alias("block"), F.col("depth") % (2 * half)
        forests = nodes.where(place == half).groupBy(F.col("parent_conv_id").alias("conv"), block)
        forests = forests.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        above = paths.where(place < half).select("conv", "node", "depth", block)
        grafts = forests.join(above, ["conv", "block"]).groupBy(F.col("node").alias("conv_id"), "depth").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
        nodes = nodes.join(grafts, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
        nodes = nodes.withColumns({"n_leaves": F.col("n_leaves") + F.col("more_leaves"), "saved_tokens": F.col("saved_tokens") + F.col("more_saved")})
        nodes = stored(nodes.drop("more_leaves", "more_saved"), "trie-nodes")
        half *= 2
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations: one for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal if role and text are. A null role or text counts as
    empty. Turns are in the order of ``turn``, nulls first, ties by role, then by a hash of the text. ``conversations`` may list further
    ids (``conv_id``) that have no turns. Rows with a null id take no part; without any conversation there are no nodes.

    Returns per node ``conv_id`` (the smallest one that begins with it), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` below it, itself included, ``saved_tokens`` (words that need no second encoding if every
    shared turn of its subtree is encoded once) and ``ends_sha256`` of the ids that end there. Conversation id and depth
    together identify a node.
    """
    empty = F.lit("")
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    # From here on a turn is a few numbers, whatever the length of its text.
    short = known.select("conv", "turn", "role", F.md5("text").alias("text"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    placed = numbered(short, ["turn", "role", "text"], within=["conv"], name="depth").withColumn("depth", F.col("depth") + 1)
    rows = stored(_named_prefixes(placed), "trie-turns")
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = stored(ids.distinct(), "trie-conversations")
    top, count = ids.agg(F.min("conv"), F.count(F.lit(1))).first()

    named = rows.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b")
    )
    named = stored(named, "trie-names")
    parents = named.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent_conv_id"))
    nodes = named.join(parents, ["depth", "up_a", "up_b"], "left").select(
        F.col("node").alias("conv_id"), "depth",
        F.when(F.col("depth") == 1, F.lit(top)).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    spark = turns.sparkSession
    roots = [] if top is None else [(top, 0, None, count, 0)]
    nodes = stored(nodes.union(spark.createDataFrame(roots, "conv_id long, depth long, parent_conv_id long, n_convs long, saved_tokens long")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))

    paths = rows.join(named.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("conv", "node", "depth")
    paths = stored(paths.union(ids.select("conv", F.lit(top).cast("long"), F.lit(0).cast("long"))), "trie-paths")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    ends = paths.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv", "end.node", "end.depth")
    digests = _id_digests(ends).withColumnRenamed("node", "conv_id")
    done = _grafted(nodes, paths, deepest).join(digests, ["conv_id", "depth"], "left")
    return done.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256")
    )
