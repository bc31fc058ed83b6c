"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import stored


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of every node (only larger ones if ``upward``, else only smaller ones) on
    the least node around it."""
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(flipped).where("a <> b") if upward else links.union(flipped).where("a > b")
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    hung = around.join(least, "a")
    if upward:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    # the node itself hangs on its least neighbour as well
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach: columns ``node``, ``root``.

    ``links`` has two columns of type long; direction, repeats and self-links do not matter. A
    node without links has no row. The number of rounds grows with the logarithm of the
    longest chain; each round is written to the checkpoint folder.
    """
    a, b = links.columns
    now = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = stored(_to_least(_to_least(now, True), False), "links")
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
