"""Feature importances of a random forest of two classes, in memory that does not grow with the table.

A forest draws the rows of each tree anew, so its rows cannot be merged, and every tree passes over all of
them once a level. The features are therefore cut into ranges first and packed, one byte a value, in blocks of
rows. A level is one job: each task counts the classes by range in every open node, and one small group per
tree picks the splits. A tree's draws follow from the seed and the block, so no task keeps them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_ROWS = 1 << 15
_MOST_RANGES = 128  # range and class share a byte

# How often a row is drawn for a tree, by a uniform 16-bit number: a Poisson number of mean 1, as in drawing with replacement.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

Asked = dict[int, dict[int, list[int]]]  # tree -> open node -> features to try there
Splits = dict[int, dict[int, tuple[int, int]]]  # tree -> split node -> feature and first range of the right side


def pack_rows(rows: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    """Blocks of rows: for each feature, twice its range plus the class, a byte a row.

    The last column of ``rows`` is the class, 0 or 1, those before it the features; ``cuts`` holds the least value of each
    range but the first.
    """
    if max(map(len, cuts)) >= _MOST_RANGES:
        raise ValueError(f"a feature has more than {_MOST_RANGES} ranges")
    cuts = [np.array(c, np.float64) for c in cuts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.concatenate(held, axis=1).tobytes()], pa.binary())], names=["block", "codes"])

        for batch in batches:
            *features, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append(np.array([np.searchsorted(at, x, "right") * 2 + (label == 1) for at, x in zip(cuts, features)], np.uint8))
            if sum(h.shape[1] for h in held) >= BLOCK_ROWS:
                yield block()
                number, held = number + 1, []
        if held:
            yield block()

    return rows.mapInArrow(scan, "block long, codes binary")


def _class_counts(asked: Asked, splits: Splits, n_features: int, width: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drawn rows of every tree by open node, feature tried there, range and class."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {tree: np.zeros((len(nodes), len(next(iter(nodes.values()))), width), np.int64) for tree, nodes in asked.items()}
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(n_features, -1)
                for tree, nodes in asked.items():
                    random = np.random.default_rng([seed, tree, number])
                    drawn = np.repeat(np.arange(codes.shape[1]), _DRAWS[random.integers(0, 1 << 16, codes.shape[1], np.uint16)])
                    place = {node: i for i, node in enumerate(nodes)}
                    below = [(1, drawn)]
                    while below:
                        node, at = below.pop()
                        if node in place:
                            for i, feature in enumerate(nodes[node]):
                                counts[tree][place[node], i] += np.bincount(codes[feature].take(at), minlength=width)
                        elif node in splits[tree]:
                            feature, cut = splits[tree][node]
                            left = codes[feature].take(at) < 2 * cut
                            below += [(2 * node, at[left]), (2 * node + 1, at[~left])]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], names=["tree", "counts"])

    return scan


def _impurity(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2 * ones * (n - ones) / np.maximum(n, 1)


def _best_splits(asked: Asked, width: int, min_instances: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The best split of each open node of one tree, from the counts of all tasks; none where no split helps."""

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        nodes = asked[tree]
        counts = sum(np.frombuffer(c, np.int64) for c in parts["counts"]).reshape(len(nodes), -1, width // 2, 2)
        found = []
        for (node, features), by_range in zip(nodes.items(), counts):
            left = np.cumsum(by_range, axis=1)[:, :-1]
            right = by_range.sum(axis=1, keepdims=True) - left
            n_left, n_right = left.sum(axis=2), right.sum(axis=2)
            gain = _impurity(left[..., 1] + right[..., 1], n_left + n_right) - _impurity(left[..., 1], n_left) - _impurity(right[..., 1], n_right)
            gain = np.where(np.minimum(n_left, n_right) >= max(1, min_instances), gain, 0.0)
            i, cut = np.unravel_index(int(np.argmax(gain)), gain.shape)
            if gain[i, cut] > 1e-9:
                sides = [bool(side[i, cut, 1] > side[i, cut, 0]) for side in (left, right)]
                found.append((tree, node, features[i], int(cut) + 1, float(gain[i, cut]), *sides))
        return pd.DataFrame(found, columns=["tree", "node", "feature", "cut", "gain", "left", "right"])

    return choose


def _prune(node: int, splits: dict[int, tuple[int, int]], says: dict[int, bool]) -> bool:
    """Drop the splits below ``node`` whose two sides predict the same class; whether the node is a leaf then."""
    if node not in splits:
        return True
    leaves = [_prune(side, splits, says) for side in (2 * node, 2 * node + 1)]
    if all(leaves) and says[2 * node] == says[2 * node + 1]:
        del splits[node]
        return True
    return False


def forest_importances(
    blocks: DataFrame, n_features: int, n_ranges: int, *, num_trees: int, max_depth: int, min_instances: int, seed: int
) -> np.ndarray:
    """Mean share of each feature in the impurity that the trees remove.

    ``blocks`` are those of :func:`pack_rows`, with at most ``n_ranges`` ranges a feature. Every node tries a random choice of features, the
    square root of their number; a single tree tries all. Splits leave ``min_instances`` drawn rows or more on both sides.
    """
    n_ranges = max(2, n_ranges)  # where all features are constant, a split is sought all the same, and not found
    tried = n_features if num_trees == 1 else int(np.ceil(np.sqrt(n_features)))
    pick = lambda tree, node: np.random.default_rng([seed, tree, node, 1]).choice(n_features, tried, replace=False).tolist()
    splits: Splits = {tree: {} for tree in range(num_trees)}
    gains: dict[tuple[int, int], tuple[int, float]] = {}
    says: dict[int, dict[int, bool]] = {tree: {} for tree in range(num_trees)}
    asked: Asked = {tree: {1: pick(tree, 1)} for tree in range(num_trees)}
    for _ in range(max_depth):
        counts = blocks.mapInArrow(_class_counts(asked, splits, n_features, 2 * n_ranges, seed), "tree int, counts binary")
        best = counts.groupBy("tree").applyInPandas(
            _best_splits(asked, 2 * n_ranges, min_instances), "tree int, node int, feature int, cut int, gain double, left boolean, right boolean"
        )
        asked = {}
        for r in best.collect():  # a row for each split of this level
            splits[r.tree][r.node] = (r.feature, r.cut)
            gains[r.tree, r.node] = (r.feature, r.gain)
            for side, one in ((2 * r.node, r.left), (2 * r.node + 1, r.right)):
                says[r.tree][side] = one
                asked.setdefault(r.tree, {})[side] = pick(r.tree, side)
        if not asked:
            break
    shares = np.zeros((num_trees, n_features))
    for tree, nodes in splits.items():
        _prune(1, nodes, says[tree])
        for node in nodes:
            feature, gain = gains[tree, node]
            shares[tree, feature] += gain
    totals = shares.sum(axis=1, keepdims=True)
    return (shares / np.where(totals > 0, totals, 1.0)).mean(axis=0)
