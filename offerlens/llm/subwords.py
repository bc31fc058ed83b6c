"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

For a model of the byte-pair kind with byte fallback. The distinct words of a batch are laid end to end and
their suffixes sorted. Binary search finds the range of suffixes that begin with each
piece, that is, all places where the piece occurs. These occurrences are edges from one
position to another. Sorted by where they end, they are relaxed from left to right:
each position keeps the one edge that pair merging would end there.

An edge fits its predecessor if merging the text of both leaves exactly these two pieces.
That holds unless, at some time, the pieces then standing on both sides of the border form a piece that
ranks before the next merge of either.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from offerlens.llm.tables import read_table

SPACE = "▁"  # stands for a blank inside pieces
MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
GROUP_CHARS = 1 << 17  # distinct words that are matched together; their index takes about 200 bytes a character
_NEVER = np.int64(1 << 60)


def read_pieces(model: str) -> list[tuple[str, float, str]]:
    """Text, score and kind (normal, byte, other) of every piece of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    kind = lambda i: "byte" if m.is_byte(i) else "other" if m.is_control(i) or m.is_unknown(i) or m.is_unused(i) else "normal"
    return [(m.id_to_piece(i), m.get_score(i), kind(i)) for i in range(m.vocab_size())]


class Pieces:
    """A vocabulary as arrays: symbols, merge order, and how each piece comes about."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == "normal"}
        n = len(pieces)
        order = {i: r for r, i in enumerate(sorted(self.ids.values(), key=lambda i: (-pieces[i][1], i)))}
        self.runs = {len(p): i for p, i in self.ids.items() if set(p) == {SPACE}}
        self.rank = np.full(n, -1, np.int64)  # single characters stand from the start
        for p, i in self.ids.items():
            if len(p) > 1:
                self.rank[i] = order[i]
        self.bytes = np.zeros(256, np.int64)
        self.text = [p.replace(SPACE, " ").encode() if kind == "normal" else bytes([int(p[3:5], 16)]) if kind == "byte" else b"" for p, _, kind in pieces]
        for i, (p, _, kind) in enumerate(pieces):
            if kind == "byte":
                self.bytes[int(p[3:5], 16)] = i
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        joins = {}
        usable = []
        for p, i in self.ids.items():
            if len(p) > 1 and set(p) == {SPACE}:
                continue  # runs of blanks merge last of all, see join_blanks
            for k in range(1, len(p)):
                if p[:k] in self.ids and p[k:] in self.ids:
                    joins[self.ids[p[:k]] * n + self.ids[p[k:]]] = self.rank[i]
            parts = self._merge(p)
            if len(parts) == 1 or len(p) == 1:
                usable.append((p, i))
                if len(p) > 1:
                    self.left[i], self.right[i] = parts[0]
        self.pairs = np.array(sorted(joins), np.int64)
        self.pair_rank = np.array([joins[k] for k in self.pairs.tolist()], np.int64)
        letters = sorted({c for p, _ in usable for c in p})
        self.symbol = np.zeros(0x110000, np.uint16)
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.bits = len(letters).bit_length()
        self.per_key = 63 // self.bits
        self.longest = max(len(p) for p, _ in usable)
        self.piece = np.array([i for _, i in usable])
        self.length = np.zeros(n, np.int64)
        self.length[self.piece] = [len(p) for p, _ in usable]
        table = np.zeros((len(usable), self.longest), np.uint64)
        for row, (p, _) in enumerate(usable):
            table[row, : len(p)] = self.symbol[[ord(c) for c in p]]
        top = np.where(np.arange(self.longest) < self.length[self.piece][:, None], table, np.uint64((1 << self.bits) - 1))
        self.low, self.high = self._keys(table), self._keys(top)

    def _merge(self, word: str) -> list[tuple[int, int]]:
        """Merge a piece's characters pair by pair; the last merge, if one piece is left."""
        parts, made = list(word), None
        while len(parts) > 1:
            found = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not found:
                return [(-1, -1)] * len(parts)
            _, k = min(found)
            made = (self.ids[parts[k]], self.ids[parts[k + 1]])
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [made] if made else []

    def _keys(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Rows of symbols packed into whole numbers that sort alike."""
        keys = []
        for at in range(0, self.longest, self.per_key):
            key = np.zeros(len(symbols), np.uint64)
            for k in range(at, at + self.per_key):
                key = (key << np.uint64(self.bits)) | (symbols[:, k] if k < self.longest else np.uint64(0))
            keys.append(key)
        return keys

    def _suffixes(self, key: np.ndarray) -> np.ndarray:
        """Positions in the order of the text from each on, as far as the longest piece reaches.

        The order by the first symbols, which ``key`` holds, gives each position a rank; two
        ranks, that many symbols apart, give the order by twice as many.
        """
        order, known = np.argsort(key), self.per_key
        while True:
            ordered = key[order]
            rank = np.empty(len(key), np.int64)
            rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
            if known >= self.longest:
                return order
            key = (rank << 32) | np.r_[rank[known:], np.zeros(min(known, len(rank)), np.int64)]
            order, known = np.argsort(key), 2 * known

    def _occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece."""
        padded = np.r_[symbols, np.zeros(self.longest, np.uint64)]
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(symbols)])
        suffixes = self._suffixes(keys[0])

        def first(wanted: list[np.ndarray], after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.piece), np.int64), np.full(len(self.piece), len(suffixes))
            while (low < high).any():
                mid = (low + high) // 2
                at = suffixes[np.minimum(mid, len(suffixes) - 1)]
                less, same = np.zeros(len(mid), bool), np.ones(len(mid), bool)
                for k, w in zip(keys, wanted):
                    x = k[at]
                    less |= same & (x < w)
                    same &= x == w
                less = (less | (same & after)) & (low < high)
                low, high = np.where(less, mid + 1, low), np.where(less, high, np.where(low < high, mid, high))
            return low

        begin, end = first(self.low, False), first(self.high, True)
        count = end - begin
        rows = np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return suffixes[rows], np.repeat(self.piece, count)

    def _pair_ranks(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = x * len(self.rank) + y
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_rank[at], _NEVER)

    def _fits(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces x and y together leaves x and y."""
        fits, left = np.ones(len(x), bool), np.arange(len(x))
        next_x, next_y = np.full(len(x), _NEVER), np.full(len(x), _NEVER)
        while len(left):
            joined = self._pair_ranks(x, y)
            crossed = (joined < next_x) & (joined <= next_y)  # of equal merges, the left one comes first
            fits[left[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            on = ~crossed & ((rx >= 0) | (ry >= 0))
            left, x, y, rx, ry, next_x, next_y = (v[on] for v in (left, x, y, rx, ry, next_x, next_y))
            undo = rx > ry  # go back before the later of the two merges
            next_x, next_y = np.where(undo, rx, next_x), np.where(undo, next_y, ry)
            x, y = np.where(undo, self.right[x], x), np.where(undo, y, self.left[y])
        return fits

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, each with a blank before it, and where each word's ids begin."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        found, sizes, at = [], [], 0
        while at < len(words):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GROUP_CHARS, "right")))
            ids, begins = self._encode_group(words[at:stop])
            found.append(ids.astype(np.int32))
            sizes.append(np.diff(begins))
            at = stop
        return np.concatenate(found), np.r_[0, np.cumsum(np.concatenate(sizes))]

    def _encode_group(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(f"\0{SPACE}{w}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
        heads = np.cumsum(lengths) - lengths
        symbols = self.symbol[points].astype(np.uint64)
        symbols[heads] = 0
        starts, pieces = self._occurrences(symbols)
        ends = starts + self.length[pieces]
        # No piece reaches over a cut, so the stretches between cuts are independent.
        over = np.cumsum(np.bincount(starts + 1, minlength=len(points) + 2) - np.bincount(ends, minlength=len(points) + 2))[: len(points) + 1]
        home = np.maximum.accumulate(np.where(over == 0, np.arange(len(over)), 0))
        depth = ends - home[starts]
        order = np.argsort(depth, kind="stable")
        starts, pieces, ends, first = starts[order], pieces[order], ends[order], (starts == home[starts])[order]
        kept = np.full(len(points) + 1, -1)
        bounds = np.r_[0, np.cumsum(np.bincount(depth))]
        for a, b in zip(bounds[:-1], bounds[1:]):
            s, p = starts[a:b], pieces[a:b]
            good = first[a:b].copy()
            rest = np.flatnonzero(~good)
            good[rest] = self._fits(kept[s[rest]], p[rest])
            kept[ends[a:b][good]] = p[good]
        at = np.flatnonzero((over == 0) & (kept >= 0))
        chosen = np.full(len(points), -1)
        while len(at):
            piece = kept[at]
            at = at - self.length[piece]
            chosen[at] = piece
            at = at[home[at] != at]
        # Characters without a piece become the pieces of their UTF-8 bytes.
        strange = symbols == 0
        strange[heads] = False
        size = (chosen >= 0).astype(np.int64)
        size[strange] = 1 + (points[strange] > 0x7F) + (points[strange] > 0x7FF) + (points[strange] > 0xFFFF)
        offsets = np.r_[0, np.cumsum(size)]
        ids = np.repeat(chosen, size)
        if strange.any():
            raw = np.frombuffer(points[strange].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
            ids[np.repeat(strange, size)] = self.bytes[raw]
        return ids, np.r_[offsets[heads], len(ids)]

    def join_blanks(self, run: int) -> list[int]:
        """Pieces of ``run`` blanks in a row: any two neighbours that form a piece merge, leftmost first."""
        parts, at = [1] * run, 0
        while at < len(parts) - 1:
            if parts[at] + parts[at + 1] in self.runs:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                at = max(0, at - 1)
            else:
                at += 1
        return [self.runs[n] for n in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin; a null or empty text has none."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        split = pc.split_pattern(texts, " ")
        counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
        flat = split.flatten().filter(pa.array(np.repeat(counts > 0, pc.list_value_length(split).to_numpy())))
        if not len(flat):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = flat.dictionary_encode()
        word_ids, begins = self.encode_words(coded.dictionary.to_pylist())
        words = coded.indices.to_numpy()
        sizes = np.diff(begins)[words]
        ends = np.cumsum(sizes)
        ids = word_ids[np.repeat(begins[words] - (ends - sizes), sizes) + np.arange(ends[-1])]
        bounds = np.r_[0, ends][np.r_[0, np.cumsum(counts)]]
        blank = ids == self.runs[1]
        if not (blank[1:] & blank[:-1]).any():
            return ids, bounds
        edges = np.zeros(len(ids) + 1, bool)
        edges[bounds] = True
        starts = np.flatnonzero(blank & (edges[:-1] | ~np.r_[False, blank[:-1]]))
        stops = np.flatnonzero(blank & (edges[1:] | ~np.r_[blank[1:], False])) + 1
        long = stops - starts > 1
        keep, known = np.ones(len(ids), bool), {}
        for a, b in zip(starts[long].tolist(), stops[long].tolist()):
            run = known.setdefault(b - a, None) or known.setdefault(-(b - a), self.join_blanks(b - a))
            ids[a : a + len(run)] = run
            keep[a + len(run) : b] = False
        return ids[keep], np.r_[0, np.cumsum(keep)][bounds]

    def decode(self, ids: np.ndarray) -> str:
        """Text of one sequence of piece ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _byte_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield row, stop
        row = stop


def _encoder(vocabulary: Pieces, text: int, names: list[str], check: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append the piece ids of column ``text`` to the first columns, as many as ``names`` has for them."""
    kept = len(names) - 1 - check

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _byte_slices(batch.column(text)):
                part = batch.slice(a, b - a)
                ids, bounds = vocabulary.encode(part.column(text))
                made = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
                if check:
                    texts = ((t.as_py() or "").replace(SPACE, " ") for t in part.column(text))
                    made.append(pa.array([vocabulary.decode(ids[i:j]) == t for i, j, t in zip(bounds[:-1], bounds[1:], texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *made], names=names)

    return scan


def _decoder(vocabulary: Pieces, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            texts = [None if x is None else vocabulary.decode(x.to_numpy(zero_copy_only=False)) for x in (s.values for s in lists)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=names)

    return scan


def _beside(df: DataFrame, *new: str) -> list[str]:
    return [c for c in df.columns if c.lower() not in new]


def encode_texts(docs: DataFrame, model: str | None = None, text_col: str = "text", out_col: str = "pieces", check_col: str | None = None) -> DataFrame:
    """Add the array of piece ids of every whole text, as the model's own library gives them.

    ``model`` is a model file the Spark driver can read (default: the 32,000-piece model in the folder that
    ``TOKENIZER_DIR`` names); executors need no copy. Null and empty texts have an empty array.
    ``check_col``, if given, tells whether decoding the ids gives the text back (a null counts as
    empty, and the blank sign as a blank). Input columns with the names of new ones are replaced.
    """
    vocabulary = Pieces(read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))
    kept = docs.select(*(F.col(f"`{c}`") for c in _beside(docs, out_col, check_col)))
    schema = StructType(list(kept.schema)).add(out_col, ArrayType(IntegerType()))
    if check_col:
        schema = schema.add(check_col, "boolean")
    if text_col in kept.columns:
        rows, at = kept, kept.columns.index(text_col)
    else:
        rows, at = docs.select(*(F.col(f"`{c}`") for c in kept.columns), F.col(text_col).alias("\0text")), len(kept.columns)
    return rows.mapInArrow(_encoder(vocabulary, at, schema.names, bool(check_col)), schema)


def decode_pieces(encoded: DataFrame, model: str | None = None, pieces_col: str = "pieces", out_col: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for; a null array gives null."""
    vocabulary = Pieces(read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))
    kept = _beside(encoded, out_col)
    rows = encoded.select(*(F.col(f"`{c}`") for c in kept), F.col(pieces_col).alias("\0pieces"))
    schema = encoded.select(*(F.col(f"`{c}`") for c in kept)).schema.add(out_col, "string")
    return rows.mapInArrow(_decoder(vocabulary, schema.names), schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, check_col="round_trip")
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")
