"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group (say, per language); neighbouring nodes are hashed together level by
level. The groups' roots are the leaves of a last tree, whose root stands for the whole dataset.

Trees are cut into aligned blocks of ``BLOCK`` nodes. A block keeps each of its levels as one string of
fixed-width hexadecimal digests: its substrings of two digests hash to the parents, and the substrings that flank a node are
the siblings in its proof. The roots of the blocks are the nodes of the next round, which is ``BLOCK`` times
smaller, until a block holds the whole tree. So no task holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import stored
from offerlens.operators.ordering import numbered

HEIGHT = 8  # levels of a block above its lowest
BLOCK = 1 << HEIGHT
_HEX = 64  # characters of a digest


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in UTF-8, a colon and itself, or as ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root to which a leaf of this digest leads along a proof."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level from number ``first`` on; fewer where it ends."""
    count = F.lit(count) if isinstance(count, int) else count
    return F.substring(level, first * _HEX + 1, count * _HEX)


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / (2 * _HEX)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(_digests(level, 2 * i, 2), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The aligned blocks of every tree: their nodes in order, and their levels from these up."""
    blocks = nodes.groupBy("tree", "n", F.shiftright("at", HEIGHT).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "kept"))).alias("nodes")
    )
    # A tree smaller than a block ends below the block's height. Levels are bytes, as the place of a substring
    # is then known without reading the text before it.
    steps = F.filter(F.sequence(F.lit(0), F.lit(HEIGHT - 1)), lambda k: F.pow(F.lit(2), k) < F.col("n"))
    lowest = F.array(F.array_join("nodes.digest", "").cast("binary"))
    return blocks.withColumn("levels", F.aggregate(steps, lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1))))))


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Each node with its proof and its tree's root; and the roots.

    ``nodes`` has ``tree``, ``n`` (nodes of this tree), ``at`` (place among them, from 0), ``digest`` and ``kept``; the largest
    tree has ``largest`` nodes.
    """
    blocks = stored(_blocks(nodes), "manifest-blocks")
    top = F.element_at("levels", -1).cast("string")
    if largest <= BLOCK:
        roots = blocks.select("tree", top.alias("root"))
        blocks = blocks.withColumns({"above": F.array().cast("array<struct<before:string,after:string>>"), "root": top})
    else:
        n = F.ceil(F.col("n") / BLOCK).cast("long").alias("n")
        tops = blocks.select("tree", n, F.col("block").alias("at"), top.alias("digest"), F.lit(None).cast("string").alias("kept"))
        higher, roots = _grow(tops, -(-largest // BLOCK))
        blocks = blocks.join(higher.select("tree", F.col("at").alias("block"), F.col("path").alias("above"), "root"), ["tree", "block"])

    def flanks(k: int) -> Column:
        level, at = F.get("levels", F.lit(k)), F.shiftright(F.col("node.at").bitwiseAND(BLOCK - 1).cast("int"), k)
        odd = at % 2
        return F.struct(_digests(level, at - odd, odd).cast("string").alias("before"), _digests(level, at + 1, 1 - odd).cast("string").alias("after"))

    own = F.slice(F.array(*[flanks(k) for k in range(HEIGHT)]), F.lit(1), F.size("levels") - 1)
    each = blocks.select("tree", "levels", "above", "root", F.explode("nodes").alias("node"))
    return each.select("tree", "node.at", "node.digest", "node.kept", F.concat(own, "above").alias("path"), "root"), roots


def build_manifest(rows: DataFrame, values: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Digest of the columns ``values`` of every row, and its proof.

    Returns the columns ``keep``, then ``leaf``, ``subroot`` (of the row's group), ``root`` (of the dataset) and ``path``: for each
    level from the leaf to the root, the sibling ``before`` and ``after`` the node, empty where there is none. A node
    without a sibling is hashed alone; a lone row is its group's root.

    Leaves ascend by ``order``, then by their digest, so that repeated keys have one order; groups
    ascend by name. Nulls come first, and null is a group. An empty table has no rows and no root. Columns to keep may
    have any name, but no maps.
    """
    leaves = rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), record_digest(*[F.col(v) for v in values]).alias("digest"), F.struct(F.lit(0), *keep).alias("kept")
    )
    # Written first, so that dealing them out by order does not read the texts again.
    leaves = numbered(stored(leaves, "manifest-leaves"), ["order", "digest"], within=["group"], name="at")
    groups = stored(numbered(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("n")), ["group"], name="tree"), "manifest-groups")
    count, largest = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    trees = groups.withColumnRenamed("group", "name")
    nodes = leaves.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", "n", "at", "digest", "kept")
    proven, subroots = _grow(nodes, largest or 0)
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(count).alias("n"), F.col("tree").alias("at"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("kept"))
    last, _ = _grow(tops, count)
    last = last.select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"), F.col("root").alias("dataset"))
    done = proven.join(last, "tree")
    return done.select(
        *[F.col("kept").getField(c).alias(c) for c in keep],
        F.col("digest").alias("leaf"), "subroot", F.col("dataset").alias("root"), F.concat("path", "above").alias("path"),
    )
