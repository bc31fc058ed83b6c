"""Personal data in texts. All names, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.personal_data import find_personal_data, passes_luhn, personal_data_report, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["1", "22", "333", ".", "..", "@", "a", "b.c", "+", " ", "-", "(", ")", "4111111111111111", "é", "%", "255.1"]


def plain(text: str) -> list[tuple[str, int, int]]:
    """The patterns one after another, each match checked as a whole."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_plain_spans_equal_the_patterns(text):
    assert plain_spans(text) == plain(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def _card(draw: random.Random) -> str:
    stem = "".join(str(draw.randint(0, 9)) for _ in range(15))
    return next(stem + str(d) for d in range(10) if passes_luhn(stem + str(d)))


def test_other_spellings_are_found_and_other_numbers_left_alone(spark):
    draw = random.Random(4)
    number = lambda n: str(draw.randint(10 ** (n - 1), 10**n - 1))
    make = [
        lambda: f"w{number(2)}@mail{number(1)}.example.com",
        lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4)),
        lambda: _card(draw),
        lambda: f"+1 ({number(3)}) 555-{number(4)}",
        lambda: number(16),
        lambda: f"{number(4)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
    ]
    rows = [(i, f"so they said {draw.choice(make)()} and left", "mine") for i in range(1200)]
    held = {
        -1: ("write to jo.doe (at) example.com today", ["jo.doe (at) example.com"]),
        -2: ("host 10.20.30[.]40 is down", ["10.20.30[.]40"]),
        -3: ("pay with 4111.1111.1111.1111 now", ["4111.1111.1111.1111"]),
        -4: ("call (487) 555-7209 now", ["(487) 555-7209"]),
        -5: ("pay with 4111.1111.1111.1112 now", []),
        -6: ("on 2019-05-12 there were 10 of 300 left, version 10.15.7", []),
        -7: ("mail jo@example.com or +1 (487) 555-7209 or 10.1.2.3", ["jo@example.com", "10.1.2.3", "+1 (487) 555-7209"]),
        -8: ("", []),
        -9: (None, []),
    }
    rows += [(i, text, "mine") for i, (text, _) in held.items()] + [(None, "jo@example.com", "mine"), (-7, held[-7][0], "mine")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = [(s.kind, s.start, s.end) for s in r.spans if s.plain]
        assert spans == plain(r.text or "")
        if r.doc_id in held:
            assert [r.text[s.start : s.end] for s in r.spans] == held[r.doc_id][1]


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
    assert find_personal_data(spark.createDataFrame([(1, "call (487) 555-7209")], schema).coalesce(1)).first().spans == []


def test_report_counts_and_digests_plain_spans(spark, tmp_path):
    text = "jo@example.com, 10.1.2.3 and 10.1.2.4"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(personal_data_report(spark, str(tmp_path)).collect())
    listed = "email:0:14,ip:16:24,ip:29:37"
    assert tuple(one) == (1, 1, 2, 0, 0, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
