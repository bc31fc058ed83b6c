"""Streaming over rows sorted by key: find keys that several owners share, in bounded memory.

Both functions run inside ``mapInArrow`` over a partition that Spark has hashed
by key and sorted by (key, owner). They hold one batch and at most the rows that
a single owner has under the key being read, so a key with any number of rows
passes through a task without being gathered. ``settle`` runs before that shuffle: what a batch can
decide by itself is dealt out by owner, so a very common key does not load one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.r_[starts[1:], len(keys)]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def settle(keys: list[np.ndarray], owners: np.ndarray, later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows to pass on from one batch, and which of them are decided.

    Decided are the rows whose key has several owners in the batch (with ``later_only``, those of all owners but
    the smallest). A row or two per such key also goes on undecided, to tell other batches.
    """
    order = np.lexsort((owners, *reversed(keys)))
    if not len(order):
        return order, np.zeros(0, bool)
    new = np.r_[True, np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])]
    own, starts = owners[order], np.flatnonzero(new)
    stops = np.r_[starts[1:], len(own)]
    if later_only:
        return order, own != np.repeat(own[starts], stops - starts)
    several = own[starts] != own[stops - 1]
    decided = np.repeat(several, stops - starts)
    tell = np.r_[starts[several], stops[several] - 1]
    return np.r_[order, order[tell]], np.r_[decided, np.zeros(len(tell), bool)]


def _open_rows(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch by its column ``decided``, if it has one."""
    at = batch.schema.get_field_index("decided")
    if at < 0:
        return batch.slice(0, 0), batch
    return batch.filter(batch.column(at)), batch.filter(pc.invert(batch.column(at)))


def shared_by_owners(key: str, owner: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the rows whose key occurs under two or more owners."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = None, None  # rows of a key with one owner so far; a key known to be shared
        for batch in batches:
            decided, batch = _open_rows(batch)
            if decided.num_rows:
                yield decided
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            keys, owners = _column(batch, key), _column(batch, owner)
            starts, stops = _runs(keys)
            several = owners[starts] != owners[stops - 1]
            several[0] |= shared is not None and keys[0] == shared
            shared = keys[-1] if several[-1] else None
            held = None if several[-1] else batch.slice(starts[-1])
            rows = np.flatnonzero(np.repeat(several, stops - starts))
            if len(rows):
                yield batch.take(pa.array(rows))

    return scan


def after_first_owner(keys: list[str], owner: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the rows whose key (of one or more columns) occurs under a smaller owner too."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            decided, batch = _open_rows(batch)
            if decided.num_rows:
                yield decided
            if not batch.num_rows:
                continue
            parts = [_column(batch, k) for k in keys]
            owners = _column(batch, owner)
            new = np.r_[True, np.logical_or.reduce([p[1:] != p[:-1] for p in parts])]
            starts = np.flatnonzero(new)
            firsts = owners[starts]
            if last == tuple(p[0] for p in parts):
                firsts[0] = first
            rows = np.flatnonzero(owners != firsts[np.cumsum(new) - 1])
            last, first = tuple(p[-1] for p in parts), firsts[-1]
            if len(rows):
                yield batch.take(pa.array(rows))

    return scan
