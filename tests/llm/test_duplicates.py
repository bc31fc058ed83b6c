"""Passage removal and near-duplicate groups against brute force, on odd rows and hot groups."""

from __future__ import annotations

import numpy as np
import pytest
from llm import brute
from offerlens.llm import near_duplicates, tables
from offerlens.llm.components import components
from offerlens.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from offerlens.llm.runs import after_first_owner, settle, shared_by_owners
from offerlens.llm.substrings import remove_repeated_passages


@pytest.mark.parametrize("window", [50, 7])
def test_passages_match_brute_force(spark, window):
    rows = brute.sample_rows()
    got = remove_repeated_passages(spark.createDataFrame(rows, brute.DOCS).repartition(5), window)
    assert got.columns == ["doc_id", "text", "Score", "n_words", "n_removed"]
    expected = brute.without_repeats(rows, window)
    texts = {r[0]: r[1] for r in rows}
    for r in got.collect():
        assert (r.n_words, r.n_removed, brute.words(r.text)) == expected[r.doc_id]
        if not r.n_removed:
            assert r.text == texts[r.doc_id]


def test_passages_with_missing_and_repeated_ids(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(None, passage), (5, passage), (5, passage), (9, "a " + passage), (9, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got.collect()) == [(0, 60, 0), (5, 60, 0), (5, 60, 0), (9, 0, 0), (9, 61, 60)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_groups_match_brute_force(spark, size, percent):
    rows = brute.sample_rows()
    got = near_duplicate_groups(spark.createDataFrame(rows, brute.DOCS).repartition(4), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute.groups(rows, size, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"t{i}" for i in range(40))
    rows = [(1, text), (2, text + " more"), (2, "quite different"), (3, None), (4, ""), (None, text), (7, "alone"), (7, "alone")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 3, 4, 7]
    assert keep_one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_that_share_a_passage_are_told_apart_before_they_are_paired(spark, monkeypatch):
    draw = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(150)]
    rows = [(i, " ".join([*passage, *(f"w{x}" for x in draw.integers(0, 10**9, 450))])) for i in range(60)]  # made-up words
    pairs, compared = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda found, *rest: pairs.append(found.count()) or compared(found, *rest))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert pairs[1] < 10


def test_steps_on_the_way_to_the_groups_are_removed(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "new_run_dir", lambda _, purpose: str(tmp_path / f"{purpose}-{len(list(tmp_path.iterdir()))}-{next(numbers)}"))
    numbers = iter(range(1000))
    rows = [(i, " ".join(f"t{j}" for j in range(40 + i % 2))) for i in range(6)]
    assert [r.doc_id for r in keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0]
    assert [p.name.rsplit("-", 2)[0] for p in tmp_path.iterdir()] == ["duplicate-groups"]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert all(roots.get(i, i) == 0 for i in range(61)) and {roots[100], roots[95]} == {90}


def test_runs_over_batches_of_any_size():
    import pyarrow as pa

    draw = np.random.default_rng(3)
    keys, owners = np.sort(draw.integers(0, 30, 200)), draw.integers(0, 4, 200)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    several = [len(set(owners[keys == k])) > 1 for k in keys]
    later = [o > owners[keys == k].min() for k, o in zip(keys, owners)]
    for size in (1, 3, 50, 200):
        batches = lambda: iter(pa.table({"k": keys, "o": owners}).to_batches(max_chunksize=size))
        assert sum(b.num_rows for b in shared_by_owners("k", "o")(batches())) == sum(several)
        assert sum(b.num_rows for b in after_first_owner(["k"], "o")(batches())) == sum(later)
    rows, decided = settle([keys], owners, later_only=True)
    assert decided.sum() == sum(later) and len(rows) == 200
