"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual form. People also write
``jo (at) example.com``, ``10.1.2[.]3`` or a phone number without its country code. For these, every run of digits and marks, and
every text around an at sign, is cut into segments: the model scores whole candidate spans by their shape, length,
check digit and edges, and dynamic programming over spans of at most ``LONGEST`` tokens chooses their boundaries and
types together.

The model learns from the texts themselves: from spans that the patterns find, the same in other spellings, and counterexamples
with the same digits in other groups or with a wrong check digit.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.llm.tables import read_table, stored
from offerlens.session import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16  # tokens of a candidate span
SHORTEST = 7  # characters of a run that may hold one
SAMPLE_TEXTS = 4000  # texts with digits or at signs that the model learns from, at most
SAMPLE_RUNS = 6000  # runs of digits or around at signs in these, at most
SURE = 3.0  # lowest score of a span, against leaving its text alone
SIZE = 1 << 12  # features are hashed to so many weights per kind

# Possessive repeats never go back, so a long run of digits is read once.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

_NUMBERS = re.compile(r"[+(]{0,2}[0-9]++(?:[ ().+/\[\]-]{1,3}+[0-9]++)++|[+(]{0,2}[0-9]{7,}+")
_AT = re.compile(r"@| ?[\[(]at[\])] ?")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|.", re.S)
_DIGITS, _NO_DIGITS = re.compile("[0-9]"), re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NO_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return found


def _runs(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that may hold a span: digits with marks between them, and what stands around an at sign."""
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() >= SHORTEST:
            yield m.span()
    for m in _AT.finditer(text):
        before, after = text[max(0, m.start() - 64) : m.start()], text[m.end() : m.end() + 128]
        before, after = before.rpartition("@")[2], after.partition("@")[0]
        if before[-1:].strip() and after[:1].strip():
            yield m.start() - len(before.split()[-1]), m.end() + len(after.split()[0])


def _edge(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else char if char in "+@/" else " "


def _features(shape: str, valid: str, edges: str) -> np.ndarray:
    """Places of a span's features among the weights."""
    groups = re.findall("9+", shape)
    marks = "".join(sorted(set(shape) - {"9"}))
    digits = sum(map(len, groups))
    sizes = re.sub("9+", lambda m: str(len(m[0])), shape) if "@" not in marks and "t" not in marks else "words"
    names = ["any", sizes, f"marks {marks}", f"digits {digits}", f"groups {len(groups)}", f"edges {edges}", f"valid {valid}", f"{valid} {marks}", f"{valid} {digits}"]
    return np.array([zlib.crc32(n.encode()) % SIZE for n in names])


def _candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int, tuple[str, str, str]]]]:
    """Number of tokens of a run, and its candidate spans: first token, token after the last, start, end, and what
    their features follow from."""
    run = text[start:end]
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(run)]
    at = _AT.search(run)
    masked = _DIGITS.sub("9", run) if not at else re.sub("[^.@()\\[\\]]+", lambda m: "t" * len(m[0]), run)
    sides = [_edge(text[start - 1 : start] or " "), *map(_edge, run), _edge(text[end : end + 1] or " ")]
    spans = []
    for i, (a, after) in enumerate(tokens):
        if not (run[a].isalnum() or run[a] in "+(" and not at):
            continue
        digits = groups = 0
        for j in range(i, min(i + LONGEST, len(tokens))):
            x, b = tokens[j]
            if at:
                if not (run[x].isalnum() and a < at.start() and b > at.end()):
                    continue
                shape, valid = re.sub("t+", "t", masked[a:b]), "dot" if "." in run[at.end() : b] else "no dot"
            else:
                if masked[x] != "9":
                    continue
                digits, groups = digits + b - x, groups + 1
                if digits > 19:
                    break
                if digits < 7 and groups < 4:
                    continue
                shape, valid = masked[a:b], "no card"
                if digits >= 13 and passes_luhn(_NO_DIGITS.sub("", run[a:b])):
                    valid = "card"
                elif groups == 4 and digits <= 12 and all(len(p) < 4 and int(p) < 256 for p in _NO_DIGITS.split(run[a:b].strip("+("))):
                    valid = "address"
            spans.append((i, j + 1, start + a, start + b, (shape, valid, sides[a] + sides[b + 1])))
    return len(tokens), spans


def _scorer(weights: np.ndarray) -> Callable[[str, str, str], tuple[float, str]]:
    """Best score of a span over all kinds, and that kind."""

    @lru_cache(maxsize=1 << 16)
    def score(*span: str) -> tuple[float, str]:
        scores = weights[_features(*span)].sum(axis=0)
        return float(scores.max()), KINDS[int(scores.argmax())]

    return score


def _open_runs(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What ``taken`` spans leave of the runs, in order and without overlaps."""
    taken, known, free = sorted((a, b) for _, a, b in taken), 0, 0
    for start, end in sorted(set(_runs(text))):
        start = max(start, free)
        while known < len(taken) and taken[known][1] <= start:
            known += 1
        for a, b in taken[known : bisect_left(taken, (end,), known)]:
            if a - start >= SHORTEST:
                yield start, a
            start = max(start, b)
        if end - start >= SHORTEST:
            yield start, end
        free = max(free, end)


def _best_spans(text: str, score: Callable[[str, str, str], tuple[float, str]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The segmentation of highest score of every run, outside the ``taken`` spans."""
    found: list[tuple[str, int, int]] = []
    for start, end in _open_runs(text, taken):
        # Best score up to each token, and the spans that lead to it, last one first.
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        for i, j, a, b, about in sorted(_candidates(text, start, end)[1], key=itemgetter(1)):
            best += [best[-1]] * (j + 1 - len(best))  # a token outside all spans adds nothing
            value, kind = score(*about)
            if value > SURE and best[i][0] + value - SURE > best[j][0]:
                best[j] = (best[i][0] + value - SURE, (best[i][1], (kind, a, b)))
        chosen, chain = [], best[-1][1]
        while chain:
            chain, span = chain
            chosen.append(span)
        found += reversed(chosen)
    return found


def _respelled(kind: str, span: str, draw: random.Random) -> tuple[str, str | None]:
    """The same data in another spelling, and the same digits as something else."""
    digits = _NO_DIGITS.sub("", span)
    if kind == "email":
        return span.replace("@", " (at) "), None
    if kind == "ip":
        return "[.]".join(span.rsplit(".", 1)), ".".join(str(int(p) + 256) for p in span.split("."))
    if kind == "card":
        fours = ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
        return fours, fours[:-1] + str((int(fours[-1]) + draw.randint(1, 9)) % 10)
    cuts = sorted(draw.sample(range(1, len(digits)), 3))
    other = "-".join(digits[a:b] for a, b in zip([0, *cuts], [*cuts, len(digits)]))
    return re.sub(r"^\+[0-9]{1,3}[ .-]+", "", span), other


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short texts around the runs of each text, with the one span that each holds, if any."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            spans = {(a, b): k for k, a, b in plain_spans(text)}
            for start, end in set(_runs(text)):
                inside = [(k, a, b) for (a, b), k in spans.items() if a < end and start < b]
                if end - start > 80 or len(inside) > 1:
                    continue
                left = max(0, start - 8)
                kind, a, b = inside[0] if inside else (None, left, left)
                rows.append((text[left : end + 8], kind, a - left, b - left))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int32(), pa.int32()))], names=["near", "kind", "start", "end"])


def fit_weights(examples: list[tuple[str, str | None, int, int]], rounds: int = 150) -> np.ndarray:
    """Weights per feature and kind that make the given segmentations most likely, with a penalty on large ones.

    ``examples`` are short texts with a kind, start and end each, or with kind null and no span.
    """
    draw = random.Random(3)
    shown = list(examples)
    for near, kind, a, b in examples:
        if kind:
            other, wrong = _respelled(kind, near[a:b], draw)
            shown.append((near[:a] + other + near[b:], kind, a, a + len(other)))
            if wrong:
                shown.append((near[:a] + wrong + near[b:], None, 0, 0))
    # All lattices side by side: an edge per candidate span, from the token it starts at to the one after it.
    edges, features, wanted, lengths = [], [], [], []
    for near, kind, a, b in shown:
        for start, end in sorted(set(_runs(near))):
            if kind and not (start < b and a < end):
                continue
            count, spans = _candidates(near, start, end)
            for i, j, x, y, f in spans:
                edges.append((len(lengths), i, j))
                features.append(_features(*f))
                wanted.append(KINDS.index(kind) if kind and (x, y) == (a, b) else -1)
            lengths.append(count)
    weights = np.zeros((SIZE, len(KINDS)))
    if not edges or max(wanted) < 0:
        return weights.astype(np.float32)
    run, first, after = np.array(edges).T
    at, gold = np.array(features), np.array(wanted)
    longest = max(lengths)
    truth = np.zeros((len(gold), len(KINDS)))
    truth[gold >= 0, gold[gold >= 0]] = 1
    by_end = [np.flatnonzero(after == t) for t in range(longest + 1)]
    by_start = [np.flatnonzero(first == t) for t in range(longest + 1)]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = weights[at].sum(axis=1)
        peak = scores.max(axis=1)
        whole = peak + np.log(np.exp(scores - peak[:, None]).sum(axis=1))
        ahead, behind = np.zeros((len(lengths), longest + 1)), np.zeros((len(lengths), longest + 1))
        for t in range(1, longest + 1):
            ahead[:, t] = ahead[:, t - 1]
            e = by_end[t]
            np.logaddexp.at(ahead[:, t], run[e], ahead[run[e], first[e]] + whole[e])
        for t in range(longest - 1, -1, -1):
            behind[:, t] = behind[:, t + 1]
            e = by_start[t]
            np.logaddexp.at(behind[:, t], run[e], behind[run[e], after[e]] + whole[e])
        likely = np.exp((ahead[run, first] + behind[run, after] - ahead[run, -1])[:, None] + scores)
        slope = np.zeros_like(weights)
        np.add.at(slope, at, (truth - likely)[:, None, :])
        slope = slope / len(lengths) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights.astype(np.float32)


def _finder(weights: np.ndarray, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
    hint, learned = re.compile("[0-9@]|[\\[(]at[\\])]"), weights.any()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(weights)
        for batch in batches:
            rows = []
            for value in batch.column(text):
                body = value.as_py() or ""
                if not hint.search(body):
                    rows.append([])
                    continue
                plain = plain_spans(body)
                more = _best_spans(body, score, plain) if learned else []
                spans = [(*s, True) for s in plain] + [(*s, False) for s in more]
                rows.append([dict(zip(("kind", "start", "end", "plain"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(kind))], names=[*batch.schema.names, "spans"])

    return scan


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``spans`` to every document: kind, start and end (characters from 0, end exclusive), by kind and start, of all
    personal data in its whole text; ``plain`` tells those that the patterns found.

    Spans that the model adds do not overlap these. It learns from at most ``SAMPLE_TEXTS`` texts, chosen by the hash of their id; if the
    patterns find nothing there, it adds nothing. Null and empty texts have no spans. Input columns named ``spans``
    are replaced.
    """
    hinted = docs.where(F.col(id_col).isNotNull() & F.col(text_col).rlike("[0-9]{3}|@")).select(F.col(id_col).alias("id"))
    chosen = stored(hinted.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS).distinct(), "personal-data-sample")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(broadcast_if_small(chosen), "id")
    examples = texts.select("body").mapInArrow(_examples, "near string, kind string, start int, end int")
    order = [F.xxhash64("near", "start"), "near", "start"]
    weights = fit_weights([tuple(r) for r in examples.orderBy(*order).limit(SAMPLE_RUNS).collect()])
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"])
    schema = StructType([*kept.schema, *StructType.fromDDL("spans array<struct<kind:string,start:int,end:int,plain:boolean>>")])
    return kept.mapInArrow(_finder(weights, [c.lower() for c in kept.columns].index(text_col.lower())), schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: how many spans of each kind the patterns find, their digest, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
