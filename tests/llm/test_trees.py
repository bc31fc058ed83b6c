"""Merkle manifests and prefix tries against plain single-machine versions. All rows are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from llm.brute import words
from offerlens.llm import manifest, prefix_trie
from offerlens.llm.manifest import build_manifest, path_digest, root_from


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per leaf the siblings before and after it on every level."""
    places, paths, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for i, at in enumerate(places):
            paths[i].append((level[at - 1], "") if at % 2 else ("", "".join(level[at + 1 : at + 2])))
            places[i] = at // 2
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


def test_manifest_equals_plain_trees(spark):
    # One group is larger than two rounds of blocks would hold if blocks had 16 nodes; ids repeat and are null.
    rows = [(i % 700, "big", "é" * (i % 5), i) for i in range(900)] + [(7, "lone", None, 1), (None, None, "x", 2), (None, None, "x", 2), (3, None, "", None)]
    rows += [(i, f"g{i}", "t", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, group string, leaf string, path long")
    own = {"HEIGHT": manifest.HEIGHT, "BLOCK": manifest.BLOCK}
    manifest.HEIGHT, manifest.BLOCK = 4, 16
    try:
        found = build_manifest(docs, ["id", "leaf"], group="group", order="id", keep=["group", "id"]).collect()
    finally:
        manifest.HEIGHT, manifest.BLOCK = own["HEIGHT"], own["BLOCK"]
    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for i, group, text, _ in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, sha(coded(i) + coded(text)), i))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: merkle([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in names}
    root, tops = merkle([trees[g][0] for g in names])
    wanted = [
        (g, i, leaf, trees[g][0], root, path + top)
        for g, top in zip(names, tops)
        for (_, _, leaf, i), path in zip(sorted(groups[g]), trees[g][1])
    ]
    assert sorted(map(repr, wanted)) == sorted(repr((*r[:5], [tuple(s) for s in r.path])) for r in found)


def test_proofs_tell_altered_rows_and_empty_tables_have_none(spark):
    docs = spark.range(300).select("id", F.lit("a").alias("lang"))
    found = build_manifest(docs, ["id"], group="lang", order="id", keep=["id"])
    folded = found.select("root", root_from(F.col("leaf"), F.col("path")).alias("right"), root_from(F.sha2(F.lit("x"), 256), F.col("path")).alias("wrong"))
    assert folded.where("root = right and root <> wrong").count() == 300
    siblings = found.where("id = 5").select("path", path_digest(F.col("path")).alias("digest")).first()
    assert siblings.digest == sha("".join(s.before + s.after for s in siblings.path))
    assert build_manifest(docs.limit(0), ["id"], group="lang", order="id").count() == 0


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    saved = {p: (len(m) - 1) * len(words(p[-1][1])) if p else 0 for p, m in members.items()}
    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], sum(not children[q] for q in below[p]), sum(saved[q] for q in below[p]),
            sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))),
        )
        for p, m in members.items()
    }


def test_trie_equals_plain_prefixes(spark, monkeypatch):
    # Short stretches and chunks, so that longer conversations and common ends take the paths of very large ones.
    monkeypatch.setattr(prefix_trie, "STRETCH", 4)
    monkeypatch.setattr(prefix_trie, "CHUNK", 3)
    draw = random.Random(8)
    say = lambda: (draw.choice(["user", "", "tool"]), draw.choice(["yes, go on", "no\tno", "", "é"]))
    long = [say() for _ in range(21)]
    conversations = {c: [say() for _ in range(draw.randint(1, 5))] for c in range(30)}
    conversations |= {c: long[: draw.choice([9, 20, 21])] + [say()] * (c % 2) for c in range(100, 112)}
    conversations |= {c: [("user", "hello there")] for c in range(200, 230)}
    rows = [(c, None if d == 0 else d, None if role == "" else role, text or None, 1) for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 1)], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    others = spark.createDataFrame([(5,), (-3,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, others).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == trie(conversations | {-3: []})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
