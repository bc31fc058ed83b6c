"""URL rules, WARC archives, article extraction and nearest neighbours on rows made for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import time

import numpy as np
import pytest
from offerlens.llm.articles import extract_articles, main_text
from offerlens.llm.nearest import nearest_vectors
from offerlens.llm.url_rules import CRAWL_RULES, judge_urls
from offerlens.llm.warc import CHUNK_BYTES, read_archives, write_archives


def judged(url: str | None) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [(len(r), r, v) for v, r in CRAWL_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, *max(fits, default=(0, None, "allow"))[1:]


def test_rules_match_plain_matching(spark):
    urls = [
        None, "", "example.org/es/", "http://example.org/es/x", "https://a.EXAMPLE.org/en/19?q=/es/", "http://notexample.org/es/1", "http://example.org",
        "http://x.com/de/1#a", "http://com/fr/", "http://x.com/DE/", "ftp://a.b.com/fr/?x", "http://example.org/en/2", "://org/", "http://x.com:80/de/", "a://b://c.org/",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, Verdict string")
    got = judge_urls(pages, CRAWL_RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"] and got.count() == 2 * len(urls)
    for r in got.collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url), r.url
    assert {r.rule for r in judge_urls(pages, []).collect()} == {None}
    assert judge_urls(pages.limit(0), CRAWL_RULES).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\n" * (CHUNK_BYTES // 8)
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://a/ b\r\n", ""), (4, "u", None), (5, "u", long), (6, "u", "alone")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    chunks = read_archives(files).orderBy("record", "chunk").collect()
    digest = lambda x: base64.b32encode(hashlib.sha1((x or "").encode()).digest()).decode()
    for i, _, body in rows:
        own = [c for c in chunks if c.record == str(i)]
        again = {1: "2", 3: "4"}.get(i)
        assert [c.chunk for c in own] == list(range(len(own))) and own[-1].last
        assert (own[-1].type, own[-1].refers_to) == (("revisit", again) if again else ("response", None))
        assert (own[-1].digest, own[-1].payload_bytes) == (digest(body), len((body or "").encode()))
        if not again:
            assert b"".join(c.data for c in own).decode() == (body or "") and own[-1].sha1_so_far == digest(body)
    assert len([c for c in chunks if c.record == "5"]) > 1
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h2>Site name</h2></header>
<ul class="menu"><li><a href="/">Home</a><li><a href="/b">News, sport</a></ul><div id="cookie-notice"><p>We use cookies, as all do. Accept them.</p></div>
%s<div class="sidebar"><p>Read this too, please. It is good.</p></div><form><p>Your name, your mail.</p></form>
<section class="comments"><p>I liked it, really. It was fun to read, all of it.</p></section><script>var a="<p>x</p>"</script><footer>&copy; us</footer>"""


def record(kind: str, name: str, block: bytes, *more: str) -> bytes:
    head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", f"Content-Length: {len(block)}", *more])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Records made up for the test, in the form that crawlers write them.
    http, ok = "Content-Type: application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    body = bytes(range(256)) * (CHUNK_BYTES // 100)
    records = [
        record("warcinfo", "a", b"software: crawler\r\n\r\nmore", "Content-Type: application/warc-fields"),
        record("request", "b", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", "content-type: application/http; msgtype=request", "WARC-Target-URI: http://x/"),
        record("response", "c", ok + body, http, "WARC-Target-URI: http://x/", "WARC-Payload-Digest:", " sha1:ABC"),
        record("response", "d", b"HTTP/1.1 204 No Content", http),  # the head never ends
        record("revisit", "e", ok, http, "WARC-Refers-To: <urn:uuid:c>"),
        record("resource", "f", b""),
    ]
    (tmp_path / "packed").write_bytes(b"".join(gzip.compress(r) for r in records))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    want = {
        "urn:uuid:a": ("warcinfo", None, None, None, b"software: crawler\r\n\r\nmore"),
        "urn:uuid:b": ("request", None, "http://x/", None, b""),
        "urn:uuid:c": ("response", None, "http://x/", "ABC", body),
        "urn:uuid:d": ("response", None, None, None, b""),
        "urn:uuid:e": ("revisit", "urn:uuid:c", None, None, b""),
        "urn:uuid:f": ("resource", None, None, None, b""),
    }
    for name in ("packed", "plain.warc"):
        chunks = read_archives(spark.createDataFrame([(str(tmp_path / name),)], "file string")).orderBy("record", "chunk").collect()
        assert {c.record for c in chunks} == set(want)
        for key, (*about, payload) in want.items():
            own = [c for c in chunks if c.record == key]
            assert [own[-1].type, own[-1].refers_to, own[-1].url, own[-1].digest] == about
            assert b"".join(c.data for c in own) == payload and max(len(c.data) for c in own) <= CHUNK_BYTES
            assert own[-1].last and own[-1].bytes_so_far == len(payload) and own[-1].payload_bytes is None
            assert own[-1].sha1_so_far == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_damaged_archives_fail(spark, tmp_path):
    for name, content in (("page", b"<html>\n"), ("cut", record("resource", "a", b"x" * 100)[:-40])):
        (tmp_path / name).write_bytes(content)
        with pytest.raises(Exception, match="no WARC archive|ends inside record"):
            read_archives(spark.createDataFrame([(str(tmp_path / name),)], "file string")).collect()


def test_articles_of_several_layouts():
    body = "<h1>A title</h1><p>First, some   text &amp; more.<br>It goes on, and on.<p>Then <a href='x'>a link</a> within; and an end.</p><ul><li>Short point.</li></ul>"
    text = "A title\n\nFirst, some text & more. It goes on, and on.\n\nThen a link within; and an end.\n\nShort point."
    for layout in ("<article>%s</article>", "<main><div class='post'>%s</div></main>", "<div class='content'>%s</div>"):
        assert main_text(PAGE % (layout % body)) == text, layout
    assert [main_text(x) for x in (None, "", "<p>", "<nav>Menu</nav>", "<p>Cut off &am")] == ["", "", "", "", "Cut off &am"]


def test_content_in_elements_named_like_furniture():
    body = "<h2 id='related-work'>Related work</h2><p>First, some text, and more of it.</p><section id='search-methods'><p>Then, a method; it works.</p></section>"
    text = "Related work\n\nFirst, some text, and more of it.\n\nThen, a method; it works."
    comments = "<section class='comments'><article><p>Nice, really.</p></article></section>"
    for wrap in ("class='content-sidebar-wrap'", "id='page' class='has-sidebar'", "class='elementor-widget elementor-widget-text'", "class='widget'", "id='sidebar'"):
        for inner in ("<article>%s</article>" + comments, "<main>%s</main>", "<div>%s</div>"):
            assert main_text(f"<body><nav>Menu</nav><div {wrap}>{inner % body}</div><div class='main-menu'><p>Home, news.</p></div>") == text, (wrap, inner)
    assert main_text(f"<form id='page'><div class='post'>{body}</div></form>") == text


def test_linked_titles_and_lists_belong_to_the_article():
    body = "<p>First, some text, and more of it.</p><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"
    text = "Title\n\nFirst, some text, and more of it.\n\nOne\n\nTwo"
    linked = f"<h1><a href='/'>Title</a></h1>{body}"
    menu = "<div><ul><li><a href='/'>Home</a></li></ul></div>"
    for page in (f"<article>{linked}</article>", f"<div>{linked}</div>", f"<main><h1>Title</h1><article>{body}</article><h2>More</h2></main>", f"<main><header><h1><a href='/'>Title</a></h1></header><article>{body}</article></main>"):
        assert main_text(f"<html><body>{menu}{page}{menu}</body></html>") == text, page


def test_text_outside_blocks_and_long_comments():
    assert main_text("Hello, this is a page of plain text.") == "Hello, this is a page of plain text."
    assert main_text("<body>Hello, this is <b>plain</b> text.</body>") == "Hello, this is plain text."
    body, said = "<p>First, some text, and more of it.</p>", "<p>I think, as a reader, that this is wrong.</p>" * 30
    for comments in ("<section class='comments'>%s</section>", "<div id='disqus'><article class='comment'>%s</article></div>", "<article class='comment reply'>%s</article>"):
        assert main_text(f"<body><article>{body}{comments % said}</article></body>") == "First, some text, and more of it.", comments


def test_time_grows_with_the_page_alone():
    def seconds(page: str) -> float:
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    for part in ("<b>x", "<div>x", "<h1>x</i>", "<b><p>x", "<div class=ad>x", "<article class=comment><p>x", "<li><td>x", "<a 'x"):
        small, large = min(seconds(part * 5_000) for _ in range(3)), seconds(part * 50_000)
        assert large < 30 * small + 0.2, part


def test_articles_keep_other_columns(spark):
    got = extract_articles(spark.createDataFrame([(1, None, 7), (2, "<p>Été, ici.</p>", 8)], "page_id int, html string, n_chars int")).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(1, None, "", 0), (2, "<p>Été, ici.</p>", "Été, ici.", 9)]
    assert extract_articles(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_neighbours_reach_their_recall(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 32)))]
    vectors[10] = (10, vectors[50][1])
    vectors[20] = (20, vectors[50][1])
    odd = [(4000, None), (4050, [0.0] * 32), (4100, [float("nan")] * 32), (4150, [None] * 32), (4200, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    units = np.array([v for _, v in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        cosine = units @ units[q]
        cosine[q] = -2
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and all(abs(cosine[v] - s) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 300 and len(got) == 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 50][:2] == [10, 20]
    few = nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert len(few) == 2 and nearest_vectors(table.limit(0), table).count() == 0
