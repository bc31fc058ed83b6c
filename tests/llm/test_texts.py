"""Encoding, decontamination, quality and language on small made-up texts and held-out rows."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from llm import brute
from offerlens.llm import subwords
from offerlens.llm.decontaminate import find_benchmark_passages
from offerlens.llm.languages import choose_examples, document_languages, identify_languages
from offerlens.llm.quality import document_quality, score_quality
from offerlens.llm.subwords import MODEL, SPACE, decode_pieces, encode_texts

TEXTS = "doc_id long, text string"


def test_pieces_equal_the_library_and_decode_back(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    draw = random.Random(2)
    texts = [None, "", " ", "a" + " " * 37 + "b", SPACE, "aaaa aaaaaaa ====", "\0x\n\n", "the representation"]
    texts += ["".join(draw.choice("aabbeett  \n\tÉß▁.,日🎉0") for _ in range(draw.randint(1, 50))) for _ in range(400)]
    texts += [r[1] for r in brute.sample_rows()]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, Pieces string")
    for r in decode_pieces(encode_texts(docs, check_col="same")).collect():
        assert r.pieces == library.encode(r.text or "") and r.same
        assert r.decoded == (r.text or "").replace(SPACE, " ")
    assert encode_texts(docs.limit(0)).count() == 0


def test_pieces_do_not_depend_on_how_words_are_grouped(monkeypatch):
    vocabulary = subwords.Pieces(subwords.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))
    texts = pa.array([None, "one  two three", "x" * 90, "", "two one déjà vu 日本"])
    whole, bounds = vocabulary.encode(texts)
    monkeypatch.setattr(subwords, "GROUP_CHARS", 7)
    parts, same_bounds = vocabulary.encode(texts)
    assert parts.tolist() == whole.tolist() and same_bounds.tolist() == bounds.tolist()


def test_other_values_match_only_if_they_repeat_alike(spark):
    item = "A clerk named Ann Lee sold 5 pens for 12 usd and then Ann Lee went home"
    docs = [
        (1, f"Before. {item} after."),
        (2, "Before. A clerk named Bob Ray sold 7 pens for 99 usd and then Bob Ray went home after."),
        (3, "Before. A clerk named Bob Ray sold 7 pens for 99 usd and then Tim Fox went home after."),
        (4, "A clerk went home."),
        (5, None),
        (None, item),
    ]
    benchmark = spark.createDataFrame([(8, item), (9, "too short"), (10, None), (None, item)], "item_id long, text string")
    got = find_benchmark_passages(spark.createDataFrame(docs, TEXTS), benchmark, window=17).collect()
    assert sorted((r.doc_id, r.item_id, r.n_windows, r.n_exact > 0) for r in got) == [(1, 8, 1, True), (2, 8, 1, False)]
    assert find_benchmark_passages(spark.createDataFrame([], TEXTS), benchmark).count() == 0
    assert find_benchmark_passages(spark.createDataFrame(docs, TEXTS), benchmark.limit(0)).count() == 0


def found(spark, items: list[str], docs: list[str]) -> set[tuple[int, int]]:
    """Positions of the documents and items that match."""
    got = find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), TEXTS), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in got.collect()}


def test_copies_of_short_items_and_of_numbers_are_found(spark):
    items = ["What comes next: 2, 3, 5, 7, 11, 13, 17, 19, 23, 29?", "Compute 12 + 7 * 3 - 45 / 9 + 81 - 6 * 2", "Who wrote Faust?", "?"]
    docs = [f"He asked: {i} Nobody knew." for i in items]
    others = ["What comes next: 1, 4, 9, 16, 25, 36, 49, 64, 81, 100?", "Who wrote Emma?"]
    assert found(spark, items, docs + others) == {(0, 0), (1, 1), (2, 2)}


def test_names_that_open_sentences_may_differ(spark):
    items = ["Mia has 4 cats. Mia buys 3 more. Mia sells 2. How many cats remain?", "Ann has 5 apples and eats 5"]
    docs = ["So: Leo has 6 cats. Leo buys 5 more. Leo sells 1. How many cats remain?", "Today, Bob has 7 apples and eats 7", "Bob has 7 apples and eats 3"]
    assert found(spark, items, docs) == {(0, 0), (1, 1)}
    assert found(spark, ["Cats sleep for most of the day"], ["As we know, Cats sleep for most of the day."]) == {(0, 0)}


def test_common_words_between_names_are_no_match(spark):
    items = [
        "the University of Oxford and the City of London in",
        "Many scholars of the University of Oxford and the City of London in those days wrote letters about trade, which nobody has printed since",
        "die Stadt der Kaufleute und die Burg der Ritter in",
        "Every morning Ann walks 3 miles past bakeries, gardens, bridges and 2 schools before Ann reaches 5 sleepy harbour workers. What is the time then, "
        "if all clocks of that town stopped long ago and only the old church bell still rings at noon for those who listen?",
    ]
    docs = [
        "He left the Bank of England and the House of Lords in May.",
        "Heute sind die Kirche der Bauern und die Schule der Kinder in Not.",
        "Every morning Tom walks 8 miles past bakeries, gardens, bridges and 4 schools before Tom reaches 9 sleepy harbour workers.",
    ]
    assert found(spark, items, docs) == {(2, 3)}


def test_whole_benchmark_items_are_found(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [r.text for r in benchmark.collect()]
    holding = {r.doc_id for r in docs.collect() if any(i in (r.text or "") for i in items)}
    assert {r.doc_id for r in find_benchmark_passages(docs, benchmark).collect()} == holding


def test_held_out_quality(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in got) >= 0.95 * len(got) > 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0), (2, None), (None, 1)]])
def test_quality_with_few_labels(spark, labels):
    docs = spark.createDataFrame([(1, "A good text."), (2, "## ## ##"), (3, None), (4, ""), (None, "x"), (1, "A good text.")], TEXTS)
    got = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)


def test_held_out_languages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 0.95 * len(got) > 0


def test_examples_of_a_large_language_are_ranked_in_parts(spark):
    known = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 'fr', 'en') as lang")
    chosen = choose_examples(known, 120)
    first = known.selectExpr("doc_id", "row_number() over (partition by lang order by xxhash64(doc_id)) as n").where("n <= 120")
    assert {r.doc_id for r in chosen.collect()} == {r.doc_id for r in first.collect()}
    assert "hashpartitioning(lang#" in (plan := chosen._jdf.queryExecution().executedPlan().toString()) and ", bucket#" in plan.rpartition("hashpartitioning(lang#")[2]


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the cat"), (5, "É")], TEXTS)
    known = [(i, "the cat and the dog", "en") for i in range(5)] + [(i, "el gato y la casa", "es") for i in range(5)] + [(9, "x", None)]
    got = {r.doc_id: r for r in identify_languages(docs, spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"] and got[5].lang_pred in ("en", "es")
    nothing = identify_languages(docs, spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_very_short_items_need_rare_words(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "No"), (3, "Who wrote Don Quixote?"), (4, "It is 42.")], "item_id long, text string")
    texts = ["We met in Paris last year, and it is 42 days since.", "The answer was no.", "They asked: who wrote Don Quixote, and why?"]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), TEXTS), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(2, 3)]
