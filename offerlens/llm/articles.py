"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of tags from the root (``html/body/article/p``). Blocks of the same path
are judged together: articles have paths with much unlinked text and punctuation per block, menus and
lists of links do not. Both ratios are summed per path, multiplied, smoothed over
neighbouring blocks, and paths above a share of the page's best are content. So is
all else in the same article or container, such as headings, short lines and lists of links.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.llm.tables import read_table

THRESHOLD = 0.1  # of the best path's ratio

# A tag whose quotes are not closed ends at the next angle bracket.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|[^>]*+(?:>|\Z))|<[!?][^>]*+(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANKS = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")

#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements inside a line of text; all others begin a new block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article.
_ASIDE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"}
#: Words that mark furniture of a page, if a name in class, id or role has no others than these and those of place and form.
_FURNITURE = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead topbar toolbar cookie cookies consent gdpr notice notification alert warning popup modal overlay newsletter subscribe "
    "subscription signup login share sharing social related recommended recommendations comment comments reply replies disqus discussion "
    "pagination pager search widget copyright disclaimer complementary contentinfo".split()
)
#: Those among them that mark readers' comments.
_COMMENTS = {"comment", "comments", "reply", "replies", "disqus", "discussion"}
_PLACES = set(
    "site main page post article entry top bottom left right primary secondary global mobile desktop list area box container wrap wrapper section block "
    "bar inner outer header links buttons button icons form slot unit text module panel x".split()
)
#: An element of the left kind ends when one of the right kind begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"}


def _furniture_name(tag: str, attributes: str) -> str | None:
    """The class, id or role that names an element as furniture, if one does."""
    if tag in ("html", "body", "main") or "=" not in attributes:
        return None
    for kind, *values in _NAMES.findall(attributes):
        if kind.lower() == "id" and re.fullmatch("h[1-6]", tag):  # the id of a heading tells its topic
            continue
        for name in "".join(values).split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
            if tag == "section" and kind.lower() == "id" and name.lower() == "discussion" or tag == "article" and not words & _COMMENTS:
                continue
            if words & _FURNITURE and words <= _FURNITURE | _PLACES:
                return name
    return None


@dataclass
class _Page:
    """Elements of a page in the order of their start tags, and its blocks of text.

    Element 0 is the page itself. Whatever a page looks like, it is read and judged in a few passes over these lists.
    """

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    path: list[int] = field(default_factory=lambda: [0])
    block: list[int] = field(default_factory=lambda: [0])  # the innermost block element around each
    named: dict[int, str] = field(default_factory=dict)  # elements named like furniture
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # innermost block element, text, linked characters
    # Tag paths, each with the one it extends.
    outer: list[int] = field(default_factory=lambda: [0])
    step: list[str] = field(default_factory=lambda: [""])


def _read(page: str) -> _Page:
    """Elements and text of a page, without what is furniture by its tag."""
    out, known = _Page(), {}
    # Open elements, with whether each is or lies in furniture, an article, a link; and the innermost block element.
    stack: list[tuple[int, bool, bool, bool, int]] = [(0, False, False, False, 0)]
    opened: Counter[str] = Counter()
    closable: list[int] = [-1]  # per open element: place in the stack of the innermost one that a start tag may end
    text: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if text:
            line = _BLANKS.sub(" ", html.unescape("".join(text))).strip()
            if line:
                out.blocks.append((stack[-1][4], line, min(linked, len(line))))
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1][1]:
            text.append(piece)
            linked += len(piece) * stack[-1][3]

    def drop(place: int) -> None:
        for element, *_ in stack[place:]:
            opened[out.tag[element]] -= 1
        del stack[place:], closable[place:]

    at = 0
    while match := _TOKEN.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag, attributes = (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            add(" ")
        if match[1]:
            if opened[tag]:
                place = len(stack) - 1
                while out.tag[stack[place][0]] != tag:
                    place -= 1
                if stack[-1][4] != stack[place - 1][4]:
                    close()
                drop(place)
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif tag in _VOID or attributes.endswith("/"):
            continue
        elif tag not in _INLINE:  # a paragraph ends where another block begins
            place = closable[-1]
            while place >= 0 and (over := out.tag[stack[place][0]]) != "p" and tag not in _ENDED_BY[over]:
                place = closable[place - 1]
            if place >= 0:
                drop(place)
        element, (above, hidden, article, link, block) = len(out.tag), stack[-1]
        out.block.append(block)
        name = "form" if tag == "form" else _furniture_name(tag, attributes)
        hidden |= tag in _ASIDE or tag in _RAW or bool(name) and tag in _INLINE or tag == "header" and not article
        if name and not hidden:
            out.named[element] = name
        path = out.path[above]
        if tag not in _INLINE:
            block = element
            label = re.search(r"""class\s*=\s*["']?([\w-]+)""", attributes) if tag in _CONTAINERS else None
            step = (path, f"{tag}.{label[1]}" if label else tag)
            path = known.setdefault(step, len(out.step))
            if path == len(out.step):
                out.outer.append(step[0])
                out.step.append(step[1])
        out.parent.append(above)
        out.tag.append(tag)
        out.path.append(path)
        stack.append((element, hidden, article or tag in ("article", "main"), link or tag == "a", block))
        opened[tag] += 1
        closable.append(len(stack) - 1 if tag == "p" or tag in _ENDED_BY else -1 if tag in _CONTAINERS else closable[-1])
    add(page[at:])
    close()
    return out


def _spread(marked: set[int], outer: list[int]) -> list[bool]:
    """Which elements (or paths) are marked or lie in a marked one."""
    inside = [0 in marked]
    for i in range(1, len(outer)):
        inside.append(i in marked or inside[outer[i]])
    return inside


def _furniture(page: _Page) -> set[int]:
    """Elements named like furniture that do not hold the page's content.

    Content is what holds the largest article or main element, if that has a quarter of the page's unlinked text, or
    most of this text with no such article beside it. Comments are none, however long, unless there is nothing else.
    """
    size, last = [0] * len(page.tag), list(range(len(page.tag)))
    for element, text, linked in page.blocks:
        size[element] += len(text) - linked
    for e in range(len(size) - 1, 0, -1):
        size[page.parent[e]] += size[e]
        last[page.parent[e]] = max(last[page.parent[e]], last[e])
    articles = {kind: [e for e, t in enumerate(page.tag) if t == kind and e not in page.named] for kind in ("main", "article")}
    holders = set()
    for found in articles.values():
        e = max(found, key=size.__getitem__, default=0)
        if e and 4 * size[e] >= size[0]:
            while e := page.parent[e]:
                holders.add(e)
    # Largest article that ends before an element, and that begins at or after one.
    before, after = [0] * (len(size) + 1), [0] * (len(size) + 1)
    for e in articles["main"] + articles["article"]:
        before[last[e] + 1] = max(before[last[e] + 1], size[e])
        after[e] = size[e]
    before = list(accumulate(before, max))
    after = list(accumulate(reversed(after), max))[::-1]

    def content(e: int) -> bool:
        if set(re.findall("[a-z]+", page.named[e].lower())) & _COMMENTS:
            return size[e] == size[0]
        return e in holders or 2 * size[e] > size[0] and 4 * max(before[e], after[last[e] + 1]) < size[0]

    return {e for e in page.named if not content(e)}


def main_text(html_text: str | None) -> str:
    """The article of one page: blocks joined by an empty line, or nothing."""
    page = _read(html_text or "")
    gone = _spread(_furniture(page), page.parent)
    blocks = [b for b in page.blocks if not gone[b[0]]]
    paths = [page.path[element] for element, *_ in blocks]
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, (_, text, linked) in zip(paths, blocks):
        total = sums[path]
        total[0] += 1
        total[1] += len(text) - linked
        total[2] += len(_PUNCTUATION.findall(text)) if linked < len(text) else 0
    ratio = {p: (chars / n) * (1 + marks / n) for p, (n, chars, marks) in sums.items()}
    smooth: dict[int, list[float]] = defaultdict(list)
    for i, path in enumerate(paths):
        around = paths[max(0, i - 1) : i + 2]
        smooth[path].append(sum(ratio[p] for p in around) / len(around))
    fused = {p: (ratio[p] + sum(v) / len(v)) / 2 for p, v in smooth.items()}
    best = max(fused, key=fused.get, default=0)
    if not ratio.get(best):
        return ""
    is_article = lambda p: page.step[p].partition(".")[0] in ("article", "main")
    home = best
    while home and not is_article(home):
        home = page.outer[home]
    if home:
        inside = _spread({home}, page.outer)
        # Titles often stand before the article, in the element around it.
        around = page.outer[home]
        while around and not is_article(around):
            around = page.outer[around]
        first = next(i for i, p in enumerate(paths) if inside[p])
        title = _titles(page, around) if around else set()
        return "\n\n".join(text for i, (_, text, _) in enumerate(blocks) if inside[paths[i]] or i < first and paths[i] in title)
    home = page.outer[best]
    below = _spread({home}, page.outer)
    kept = {p for p, v in fused.items() if ratio[p] and (v >= THRESHOLD * fused[best] or home and below[p] or p == home)}
    # Links count if they share the very element with the best blocks; right in the body they may be a menu.
    homes: set[int] = set()
    if page.step[home].partition(".")[0] not in ("", "html", "body"):
        for path, (element, *_) in zip(paths, blocks):
            if path == best:
                homes.add(page.block[element])
    shared = _spread(homes, page.parent)
    return "\n\n".join(text for path, (element, text, _) in zip(paths, blocks) if path in kept or shared[element])


def _titles(page: _Page, around: int) -> set[int]:
    """Paths that lead to a heading in the path ``around``, but in no article within it."""
    own, titles = {around}, set()
    for path, step in enumerate(page.step):
        if page.outer[path] in own and path and not step.startswith("article"):
            own.add(path)
            if page.outer[path] in titles or re.fullmatch("h[1-6]", step):
                titles.add(path)
    return titles


def extract_articles(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out. A null or
    empty page, or one without text, gives an empty text. Input columns named like the new ones are
    replaced, unless the page itself is in ``text``: then it is replaced by its article.
    """
    kept = pages.select([F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")])
    rows = kept.withColumn("\0page", pages[html_col]) if html_col.lower() in ("text", "n_chars") else kept.withColumn("\0page", F.col(html_col))
    schema = StructType(list(kept.schema)).add("text", "string").add("n_chars", "long")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return rows.mapInArrow(scan, schema)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", "n_chars")
