"""Plain single-machine versions of the corpus operators, and rows to try them on. All texts are made up."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, n_words string, Score int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_rows(seed: int = 5) -> list[tuple]:
    """Texts with shared passages, near copies, odd blanks, nulls, repeats and one very long text."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)] + ["The", "of", "x,"]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage = prose(70)
    base = prose(120).split(" ")
    texts = [prose(draw.randint(0, 200)) for _ in range(40)]
    texts += [f"{prose(30)}\n{passage}\t {prose(20)}" for _ in range(12)]
    for _ in range(15):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = "edited"
        texts.append("  ".join(copy))
    texts += [None, "", " \n", "one", "two words", "TWO words", "of " * 200, prose(20_000), passage, passage]
    draw.shuffle(texts)
    return [(i * 3 + 1, t, "kept", i) for i, t in enumerate(texts)]


def without_repeats(rows: list[tuple], window: int) -> dict[int, tuple[int, int, list[str]]]:
    first: dict[tuple, int] = {}
    split = {r[0]: words(r[1]) for r in rows}
    for i, w in split.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in split.items():
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    return out


def groups(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for r in rows:
        w = words((r[1] or "").translate(LOWER))
        sets[r[0]] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}
