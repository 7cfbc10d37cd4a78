"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a row of words and tags.  Words score above zero and tags below, by log
odds learned from pages that mark their article themselves; the run with the highest
sum, found in one pass, is the main text.

Menus, adverts and the like also stand inside articles, where a run cannot avoid
them.  So elements are scored too, by their names and the parts of their class
names: by how many words such elements hold inside and outside of marked articles.
An element that scores low is left out of the row.  What few pages show, such as
reader comments, has a score to start from (``ASIDES``), which pages can overrule.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages to learn from at most, the first by hash of their id.
LABELLED = 2_000

#: The attributes of a tag; a quote opens a quoted value only after an equals sign.
ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s<>]*)|[^<>=])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|title|textarea)(?=[\s/>])(?:{ATTRIBUTES}(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>{ATTRIBUTES})>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s]*))?")
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold the main text.
MAIN = frozenset(("article", "main"))
#: Elements, and parts of class names, ids and roles, of what is no main text.
ASIDE_NAMES = frozenset("nav footer header aside form button select menu dialog iframe object svg template noscript".split())
ASIDES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored "
    "subscribe".split()
)
#: Parts of the class names of main texts.
CONTENTS = frozenset("article content entry main post story text".split())
#: Class names with these parts tell what a page has, not what the element is.
LAYOUT = frozenset("has with without no".split())
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CELLS = frozenset("td th caption table button object".split())
ROWS = frozenset("tr tbody thead tfoot td th caption table".split())
#: Which open elements a start tag ends, and the elements that this does not reach beyond.
ENDS = (
    {"li": (frozenset(["li"]), BLOCKS - {"li", "address", "div", "p"})}
    | dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), BLOCKS - {"dt", "dd", "address", "div", "p"}))
    | dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["tr", "table"])))
    | {"tr": (frozenset(["tr"]), frozenset(["table"]))}
    | dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot"]), frozenset(["table"])))
)
#: Elements whose end tag may be missing.
OPEN_END = frozenset(["p", *ENDS])
PARAGRAPH = frozenset(["p"])

WORD = "#word"
#: The tags around all main text that a page marks.
EDGE = "#main"
#: Score of a tag that no page to learn from has.
UNSEEN = -0.25
#: Elements that score less are left out; one part of a name scores this much at most.
LEFT_OUT, STRONGEST = -1.0, 5.0


class Element(NamedTuple):
    """An element from its start tag to the token after its end; 0 where that is missing."""

    name: str
    parts: tuple[str, ...]
    start: int
    end: int


def _parts(name: str, attributes: str) -> tuple[str, ...]:
    """What an element is scored by: ``.part`` of its class names, and its name if that says more."""
    found: list[str] = []
    for key, value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        if key.lower() in ("class", "id", "role"):
            for kind in value.strip("\"'").split():
                parts = [p.lower() for p in PART.findall(kind)]
                found += [] if LAYOUT.intersection(parts) else parts
    parts = tuple("." + p for p in dict.fromkeys(found))
    return parts + (name,) if name in ASIDE_NAMES or not parts and name not in MAIN else parts


def parse(page: str) -> tuple[list[tuple[str, str]], list[Element]]:
    """(tag name, "") and ("", text) in page order, and the elements by their start.

    End tags start with ``/``.  Missing end tags are put where HTML has them.
    """
    found: list[tuple[str, str]] = []
    begun: list[tuple[str, tuple[str, ...], int]] = []
    ends: list[int] = []
    opened: list[tuple[str, int]] = []
    depth: defaultdict[str, int] = defaultdict(int)

    def nearest(names: frozenset[str], limits: frozenset[str]) -> int:
        if any(depth[n] for n in names):
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] in names:
                    return i
                if opened[i][0] in limits:
                    break
        return len(opened)

    def end(at: int, tagged: bool = False) -> None:
        """End the open elements from ``at`` on, here or with the end tag just seen."""
        for name, i in opened[at:]:
            depth[name] -= 1
            if tagged or name in OPEN_END:
                ends[i] = len(found)
        del opened[at:]

    for m in TOKEN.finditer(page):
        name = (m["name"] or "").lower()
        if not name:
            if m["text"]:
                found.append(("", m["text"]))
            continue
        if m["close"]:
            limits = frozenset(["table"]) if name in ROWS else CELLS if name in BLOCKS or name in ASIDE_NAMES else BLOCKS
            at = nearest(frozenset([name]), limits)
            end(at + 1)
            found.append(("/" + name, ""))
            end(at, tagged=True)
            continue
        if name in BLOCKS:
            end(nearest(PARAGRAPH, CELLS))
        if name in ENDS:
            end(nearest(*ENDS[name]))
        if name not in VOID and not m["rest"].endswith("/"):
            # The header of an article belongs to it.
            own = name in ("html", "body") or name == "header" and depth["article"]
            opened.append((name, len(ends)))
            depth[name] += 1
            begun.append((name, () if own else _parts(name, m["rest"]), len(found)))
            ends.append(0)
        found.append((name, ""))
    end(0)
    return found, [Element(*e, end) for e, end in zip(begun, ends)]


def _score(element: Element, weights: dict[str, float]) -> float:
    return sum(weights.get("<" + p, 0.0) for p in element.parts)


def _marked(elements: list[Element], names: frozenset[str], weights: dict[str, float], last: int) -> list[tuple[int, int]]:
    """Where the outermost elements of these names lie, without those that score low."""
    spans: list[tuple[int, int]] = []
    for e in elements:
        if e.name in names and (not spans or e.start >= spans[-1][1]) and _score(e, weights) > LEFT_OUT:
            spans.append((e.start, e.end or last))
    return spans


def tokens(page: str, weights: dict[str, float]) -> list[tuple[str, str]]:
    """The words and tags of a page without the elements that score low.

    ``-`` and their name stand in their place.  What holds marked main text is
    kept, as is what holds the main heading of a page without marks, and an element
    that lacks the end tag it needs.
    """
    found, elements = parse(page)
    marks = _marked(elements, MAIN, weights, len(found))
    starts = [start for start, _ in marks] or [e.start for e in elements if e.name == "h1"]
    hidden, until = {}, 0
    for e in elements:
        if e.end and e.start >= until and _score(e, weights) <= LEFT_OUT:
            after = bisect_right(starts, e.start)
            holds = after < len(starts) and starts[after] < e.end
            if not holds or not marks and e.name in ASIDE_NAMES and e.name != "form":
                hidden[e.start] = until = e.end
    if marks:
        first, last = marks[0][0], marks[-1][1] - 1
        found[first] = (EDGE, "")
        if found[last][0].lstrip("/") in MAIN:
            found[last] = ("/" + EDGE, "")
    out, at = [], 0
    while at < len(found):
        out.append(("-" + found[at][0], "") if at in hidden else found[at])
        at = hidden.get(at, at + 1)
    return out


def labelled_counts(page: str) -> list[dict]:
    """Words and tags inside and outside of marked articles, and words by element.

    Words outside count for the outermost element around them that holds no article:
    a menu is no main text, which says nothing about the lists and links in it.  On
    pages with articles, the rest of their main element counts for neither side.
    """
    found, elements = parse(page)
    start_scores = weights_from({})
    mains = _marked(elements, MAIN, start_scores, len(found))
    articles = _marked(elements, frozenset(["article"]), start_scores, len(found)) or mains
    counts: Counter[tuple[str, bool]] = Counter()
    if not articles:
        return []
    before = [0]
    for tag, text in found:
        before.append(before[-1] + (0 if tag else len(text.split())))

    def inside(spans: list[tuple[int, int]], at: int) -> bool:
        i = bisect_right(spans, (at, len(found) + 1)) - 1
        return i >= 0 and spans[i][0] < at < spans[i][1] - 1

    blamed, until, starts = [], 0, [start for start, _ in mains]
    for e in elements:
        within, size = inside(articles, e.start), before[e.end] - before[e.start]
        if not e.end or e.start < until or not within and inside(mains, e.start):
            continue
        if not within:
            if bisect_left(starts, e.start) < bisect_left(starts, e.end):
                continue
            until = e.end
            blamed.append((e.start, e.end))
        for part in e.parts:
            counts["<" + part, within] += size
    edges = {mains[0][0]: EDGE, mains[-1][1] - 1: "/" + EDGE}
    at = 0
    for start, end in [*blamed, (len(found), 0)]:
        for i in range(at, start):
            tag, text = found[i]
            if i in edges or inside(articles, i) or not inside(mains, i):
                counts[edges.get(i, tag) or WORD, inside(articles, i)] += 1 if tag else len(text.split())
        at = end
    return [{"token": t, "inside": i, "n": n} for (t, i), n in counts.items()]


def weights_from(seen: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Scores of a word, of tags, and of parts of elements (``<`` before them), from counts."""
    total = {i: 1 + sum(n for (t, side), n in seen.items() if side == i and t[0] != "<") for i in (True, False)}

    def odds(token: str) -> float:
        inner, outer = seen.get((token, True), 0), seen.get((token, False), 0)
        return math.log((inner + 0.5) / total[True]) - math.log((outer + 0.5) / total[False])

    def lowest(token: str) -> float:
        """Few sightings outside articles say little about a tag that articles may hold."""
        return -math.inf if EDGE in token else UNSEEN * math.log(math.e + seen.get((token, False), 0))

    # Words that elements are taken to have held before any page is seen.
    known = {("<" + n, False): 1000 for n in ASIDE_NAMES} | {("<." + n, False): 1000 for n in ASIDES}
    known |= {("<." + n, True): 10 for n in CONTENTS}
    weights = {}
    for token in {t for t, _ in (*seen, *known)} - {WORD}:
        if token[0] == "<":
            inner, outer = (1 + seen.get((token, i), 0) + known.get((token, i), 0) for i in (True, False))
            weights[token] = min(max(math.log(inner / outer), -STRONGEST), STRONGEST)
        else:
            weights[token] = min(max(odds(token), lowest(token)), -0.05)
    # Where all words outside articles are in elements that score low, the odds of a word have no bound.
    return weights | {WORD: min(max(odds(WORD), 0.25), 1.0) if seen else 1.0}


def learn_weights(pages: DataFrame, limit: int = LABELLED) -> dict[str, float]:
    """Scores from those of ``limit`` pages that mark their main text.

    The pages are chosen by their ids alone, and each is counted where it is read.
    """

    @F.arrow_udf("array<struct<token:string,inside:boolean,n:long>>")
    def counts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("token", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))
        for batch in pages:
            yield pa.array([labelled_counts(p.as_py() or "") for p in batch], kind)

    ids = pages.select("page_id").where("page_id IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(limit)
    sample = pages.select("page_id", "html").join(F.broadcast(ids.distinct()), "page_id", "left_semi")
    rows = sample.select(F.explode(counts("html")).alias("c")).groupBy("c.token", "c.inside").agg(F.sum("c.n").alias("n"))
    # As many rows as the sample has tags and parts of class names; rare ones say nothing.
    return weights_from({(r["token"], r["inside"]): r["n"] for r in rows.where("n > 1").collect()})


def best_run(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum above zero; the first of equals."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best run, each on one line, with an empty line between."""
    found, word = tokens(page or "", weights), weights[WORD]
    run = best_run([weights.get(tag, UNSEEN) if tag else word * len(text.split()) for tag, text in found])
    blocks, line = [], []
    for tag, text in [*found[slice(*run)], ("p", "")]:
        if not tag:
            line.append(text)
        elif tag == "br":
            line.append(" ")
        elif tag.lstrip("/-") in BLOCKS or EDGE in tag:
            blocks.append(" ".join(html.unescape("".join(line)).split()))
            line = []
    return "\n\n".join(filter(None, blocks))


def extract(page: Column, weights: dict[str, float]) -> Column:
    """The main text of a page; empty if it has none or the page is null."""

    @F.arrow_udf("string")
    def text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py(), weights) for p in batch], pa.string())

    return text(page)
