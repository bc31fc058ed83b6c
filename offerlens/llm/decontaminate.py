"""Benchmark passages in documents, found even with other numbers, names or units.

Every window of a benchmark item's words is looked up by hash in all documents, and so is every short item
as a whole. Besides, texts become templates: numbers, names and units turn into placeholders of their type,
and windows that are mostly words are looked up as templates too. Such a match also needs
consistent slots: wherever the item repeats a value, the document must repeat one too, and
nowhere else. So "Ann has 5 apples and eats 5" matches "Bob has 7 apples and eats 7", but not "... eats 3".
Common words between placeholders say little: without a window found word for word, templates count only if they
cover most of the item or share enough telling words with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table, stored
from offerlens.llm.words import SLICE_BYTES, mix, text_bytes, word_hashes
from offerlens.session import broadcast_if_small

WINDOW = 10  # words of a template window; a shorter item is one window
SHORTEST = 6  # words of the shortest item that is looked for with other values, and of the shortest that any words make count
RARE = 2  # words, neither common nor numbers, that an even shorter item must have to be looked for
TELLING = 8  # different words, neither common nor placeholders, that make a part of an item count by templates alone
FILTER_BITS = 22  # size of the filter that documents are read with, whatever the benchmark's size

#: Units of measure and money that follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec min h hr hrs kb mb gb tb hz kw kwh mph kph usd eur gbp "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars cent cents euro euros"
).split()
#: Words that are no names, though they often open a sentence. "Will" and "may" are missing, as they are names too.
COMMON = (
    "a an the this that these those and or but nor so yet if then else when while where why who whom whose which what how because since until unless "
    "though although as at by for from in into of off on onto out over per than through to under up upon with within without about above across after "
    "against along among around before behind below between beyond during near toward towards i you he she it we they me him her us them my your his its "
    "our their mine yours am is are was were be been being do does did done has have had having can could would should might must shall not no yes "
    "all any both each every either neither few many much more most less least other others another some such same own only just also too very "
    "there here now again once one two three first next last let s t d ll m re ve "
    "der die das den dem des ein eine einer einem einen eines und oder aber denn wenn als ob dass weil wie wo wer was wann warum welche welcher welches "
    "ist sind war waren sein hat haben hatte wird werden wurde wurden kann nicht kein keine von vom zu zum zur mit nach bei aus auf für Für über Über unter "
    "vor durch gegen ohne um bis seit im ich du er sie es wir ihr sich man auch noch nur schon so sehr mehr "
    "el la los las un una unos unas y e o u pero si cuando donde como porque que qué cual cuál cuánto cuántos cuántas quien quién de del al en con sin por "
    "para sobre entre hasta desde es son era fue ser está están ha han hay no se su sus lo le les yo él Él ella ellos más muy ya también "
    "le les une des du et ou où Où mais donc car si quand comme que qui quoi quel quelle quels quelles combien pourquoi à À au aux dans sur sous avec sans "
    "pour par chez vers est sont était être Être a ont avait ne pas plus je tu il elle on nous vous ils elles ce cet cette ces son sa ses leur leurs y c l n qu j "
    "il lo gli i uno di da dal della delle dei nel nella che chi cosa quanto quanti per con su tra fra è È sono non più "
    "os as um uma do dos na nas nos ao em com não mais são é É het een en van voor met op te aan bij niet ook dat deze zijn wordt"
).split()
_UNITS, _COMMON = (np.unique(word_hashes(x)) for x in (UNITS, COMMON))

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_PART = np.zeros(256, bool)  # bytes of words; all others separate
_PART[48:58] = _PART[65:91] = _PART[97:123] = _PART[128:] = True


def _among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which words are in the sorted ``known``."""
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _templates(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, where each text's words begin, words with placeholders, and plain words."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        part, begins = data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        inside = _PART[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[begins] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
        plain = word_hashes(part, starts, ends)
        of_text = np.searchsorted(starts, begins)
        words = plain.copy()
        if len(words):
            digits = np.r_[0, np.cumsum((part >= 48) & (part < 58))]
            number = digits[ends] > digits[starts]
            first, second = part[starts], part[np.minimum(starts + 1, len(part) - 1)]
            capital = ((first >= 65) & (first < 91)) | ((first == 0xC3) & (second >= 0x80) & (second < 0x9F))
            unit = np.r_[False, number[:-1]] & _among(plain, _UNITS)
            # Whatever stands before a word, so that a passage has the same template wherever it is.
            words[np.flatnonzero(capital)[~_among(plain[capital], _COMMON)]] = _NAME
            words[unit] = _UNIT
            words[number] = _NUMBER
        yield row, of_text, words, plain
        row = stop


def _windows(of_text: np.ndarray, words: np.ndarray, plain: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Hashes of the ``size`` words from each word on, as they are and as a template with its slot pattern; which
    windows lie in one text; and how many slots each has."""
    count = max(0, len(words) - size + 1)
    slot = words <= _UNIT
    # How far back the same value last filled a slot of the same text.
    back = np.zeros(len(words), np.int64)
    at = np.flatnonzero(slot)
    if len(at):
        owner = np.searchsorted(of_text, at, "right")
        order = np.lexsort((at, plain[at], owner))
        value, owner, place = plain[at][order], owner[order], at[order]
        same = np.flatnonzero((value[1:] == value[:-1]) & (owner[1:] == owner[:-1])) + 1
        back[place[same]] = place[same] - place[same - 1]
    template, slots, exact = (np.full(count, size, np.uint64) for _ in range(3))
    for k in range(size):
        factor = np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
        template += words[k : k + count] * factor
        exact += plain[k : k + count] * factor
        if len(at):
            gap = back[k : k + count]
            slots += np.where(gap <= k, gap, 0).astype(np.uint64) * factor
    filled = np.r_[0, np.cumsum(slot)]
    last = np.repeat(of_text[1:], np.diff(of_text))[:count]
    return mix(exact), mix(mix(template) + slots), np.arange(count) + size <= last, filled[size:][:count] - filled[:count]


def _item_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of the benchmark under the keys that documents may have them by."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, of_text, words, plain in _templates(batch.column(1)):
                lengths = np.minimum(np.diff(of_text), window)
                telling = (words > _UNIT) & ~_among(plain, _COMMON)
                for size in np.unique(lengths[lengths > 0]).tolist():
                    exact, template, inside, filled = _windows(of_text, words, plain, size)
                    texts = np.repeat(np.arange(len(lengths)), np.diff(of_text))[: len(inside)]
                    own = inside & (lengths[texts] == size)
                    worded = own & (2 * filled <= size)
                    # Different windows of each text that a document with other values could have.
                    pairs = np.unique(np.stack([texts[worded].astype(np.uint64), template[worded]]), axis=1)
                    of_item = np.bincount(pairs[0].astype(np.int64), minlength=len(lengths))
                    # A word or two, such as an answer, stand in many texts that never saw the benchmark.
                    rare = np.r_[0, np.cumsum(~_among(plain, _COMMON) & (words != _NUMBER))]
                    if size < min(SHORTEST, window):
                        own &= rare[size:][: len(own)] - rare[: len(own)] >= RARE
                    varied = worded & (filled > 0) & (size >= min(SHORTEST, window))
                    for at, key, verbatim in ((np.flatnonzero(own), exact, True), (np.flatnonzero(varied), template, False)):
                        span = at[:, None] + np.arange(0 if verbatim else size)
                        told = telling[span]
                        ends = np.r_[0, np.cumsum(told.sum(axis=1))].astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array(texts[at] + first)), pa.array(key[at].view(np.int64)), pa.array(template[at].view(np.int64)),
                                pa.array(np.full(len(at), verbatim)), pa.array(np.full(len(at), size, np.int32)), pa.array(of_item[texts[at]]),
                                pa.ListArray.from_arrays(pa.array(ends), pa.array(plain[span][told].view(np.int64))),
                            ],
                            names=["item", "key", "window", "verbatim", "words", "of_item", "telling"],
                        )

    return scan


def _document_windows(sizes: list[int], filter_bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of the windows of the given sizes that may be the benchmark's."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(filter_bits).astype(bool)
        for batch in batches:
            for first, of_text, words, plain in _templates(batch.column(1)):
                for size in sizes:
                    exact, template, inside, filled = _windows(of_text, words, plain, size)
                    varied = inside & (filled > 0) & (2 * filled <= size)
                    for key, good in ((exact, inside), (template, varied)):
                        at = np.flatnonzero(good & wanted[(key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                        if len(at):
                            texts = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))[at] + first
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts)), pa.array(key[at].view(np.int64))], names=["doc", "key"])

    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id``, ``item_id``, ``n_windows`` (different
    template windows found), ``n_exact`` (different windows found word for word).

    ``benchmark`` has ``item_id`` and ``text``. Items of fewer than six words, and windows that are mostly
    placeholders, are found word for word only. Of these short items, only those with two rare words are looked for: "Paris" or
    "No" tell nothing about a document. A document without any such window counts if it has more than half
    of the item's windows as templates, or templates with eight different telling words. Null ids and null or empty texts give no rows; documents without a passage
    have none either. Rows that share an id are counted together.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    known = stored(items.mapInArrow(_item_windows(window), f"item {item_type}, key long, window long, verbatim boolean, words int, of_item long, telling array<long>").distinct(), "benchmark-windows")
    # One bit per value of the leading hash bits: of a fixed size, however large the benchmark is.
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    marks = known.select(place.alias("place")).selectExpr("shiftright(place, 3) as byte", "shiftright(128, cast(place & 7 as int)) as bit")
    bits = marks.groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    filter_bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in bits.collect():
        filter_bits[row["byte"]] = row["bits"]
    sizes = sorted(r["words"] for r in known.select("words").distinct().collect())
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    found = rows.mapInArrow(_document_windows(sizes, filter_bits), f"doc {doc_type}, key long").distinct()
    matches = (
        found.join(broadcast_if_small(known.drop("words")), "key")
        .groupBy(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"))
        .agg(
            F.countDistinct("window").alias("n_windows"),
            F.countDistinct(F.when(F.col("verbatim"), F.col("key"))).alias("n_exact"),
            F.min("of_item").alias("of_item"),
            F.size(F.array_distinct(F.flatten(F.collect_set("telling")))).alias("n_telling"),
        )
    )
    enough = (F.col("n_telling") >= TELLING) | ((F.col("n_telling") > 0) & (2 * F.col("n_windows") > F.col("of_item")))
    return matches.where((F.col("n_exact") > 0) | enough).select("doc_id", "item_id", "n_windows", "n_exact")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they come from."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
