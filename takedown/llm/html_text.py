"""Main text of web pages by minimum cuts.

A page is cut into blocks of text.  Each block's evidence for being content
or boilerplate becomes its capacity from the source or to the sink; blocks
that follow each other or stand side by side in the page's tree are joined by
edges that are stronger the closer they are.  The minimum cut then labels all
blocks at once, so that a doubtful block goes with its surroundings.

The evidence has two parts: what the page's elements and their names say, and
what a classifier says of the block's form.  The classifier learns from pages
that mark their article (``learn_forms``) and then also judges those that do not.

A null or empty page, and one without content, has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from math import log
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.batches import append_column

BLOCK_TAGS = frozenset((
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul").split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold no article text, by tag and by words in class, id and role.
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form label menu nav option select".split())
BOILERPLATE_WORDS = frozenset((
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promoted promotion recommended related replies reply respond share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget widgets").split())
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
SENTENCE_ENDS = ".!?:;\"'"
LAYOUT_WORDS = frozenset("has layout no page with without wrapper".split())

# Quotes count only around values, so a stray one does not hide the end of its tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:svg|math)(?=[\s/])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?<=/)>
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|object|svg|math|video|audio|canvas)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>
    |<[!?/a-z][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COPYRIGHT = re.compile(r"(?:(?:©|\(c\)|copyright)\s*){1,2}\d{4}.{0,150}|.{0,150}\ball rights reserved\.?", re.I)


class Block(NamedTuple):
    """``path``: the numbers of the open elements, outermost first."""

    text: str
    path: tuple[int, ...]
    tag: str
    linked: int
    hint: int


def _names_content(value: str) -> bool:
    """Whether a class such as ``entry-content`` names the text of an article."""
    parts = ([w.lower() for w in WORDS.findall(name)] for name in value.strip("\"'").split())
    return any(len(words) > 1 and CONTENT_WORDS.issuperset(words) for words in parts)


def _hint(tag: str, attributes: str, outer: int) -> int:
    """2 inside article or main, 1 inside other content, -1 inside a form, -2
    inside other boilerplate, 0 unknown.  Boilerplate lasts, but a form can
    span a whole page and hold its article."""
    if outer == -2 or tag in BOILERPLATE_TAGS - {"form"}:
        return -2
    values = NAMES.findall(attributes) if "=" in attributes else []
    names = {w.lower() for value in values for w in WORDS.findall(value)}
    content = tag in CONTENT_TAGS or not CONTENT_WORDS.isdisjoint(names)
    if names and tag not in ("html", "body", "main", "article") and not BOILERPLATE_WORDS.isdisjoint(names - {"form"} if tag == "form" else names):
        if LAYOUT_WORDS.isdisjoint(names) and not any(map(_names_content, values)):
            return -2
    if (tag == "header" or "header" in names) and not content and outer <= 0:
        return -2
    if tag == "form":
        return -1
    if tag in CONTENT_TAGS:
        return 2
    return max(outer, 1) if content else outer


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order, with decoded text."""
    out: list[Block] = []
    stack: list[tuple[str, int, int]] = []  # tag, number, hint
    text: list[str] = []
    linked, link, number, at = 0, False, 0, 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            tag = next((t for t, _, _ in reversed(stack) if t in BLOCK_TAGS), "")
            path = tuple(n for t, n, _ in stack if t in BLOCK_TAGS)
            out.append(Block(joined, path, tag, min(linked, len(joined)), stack[-1][2] if stack else 0))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part:
            text.append(unescape(part) if "&" in part else part)
            linked += len(text[-1].strip()) if link else 0

    for found in MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br":
            text.append(" ")
        if tag == "a":
            link = not found["end"]
        if found["end"]:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID_TAGS:
            while stack and (tag in BLOCK_TAGS and stack[-1][0] == "p" or tag == "li" == stack[-1][0] or stack[-1][0] == "head" and tag == "body"):
                stack.pop()
            if tag in BLOCK_TAGS:  # text markup left open ends with its block
                while stack and stack[-1][0] not in BLOCK_TAGS:
                    stack.pop()
                if stack and stack[-1][0] == "p":
                    stack.pop()
            number += 1
            stack.append((tag, number, _hint(tag, found["attributes"], stack[-1][2] if stack else 0)))
    add(html[at:])
    flush()
    return out


def _traits(block: Block) -> tuple[str, ...]:
    """The form of a block: its length, share of links, element and last character.
    Elements that mark a part of the page count as plain ones, as others use them."""
    size, element = len(block.text), "div" if block.tag in BOILERPLATE_TAGS | CONTENT_TAGS else block.tag
    return (f"length {min(size.bit_length(), 9)}", f"links {4 * block.linked // size}", f"element {element}",
            f"sentence {block.text[-1] in SENTENCE_ENDS}")


def learn_forms(pages: DataFrame, html_col: str) -> dict[str, float]:
    """What each trait of a block says for content (above 0) or boilerplate.

    A naive Bayes classifier: traits are counted over all blocks of all pages
    that lie in a marked article or in marked boilerplate.  Empty if either kind
    is missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                for block in blocks(html.as_py() or ""):
                    if abs(block.hint) == 2:
                        counts.update((trait, block.hint > 0) for trait in ("", *_traits(block)))
        rows = [{"trait": trait, "content": content, "n": n} for (trait, content), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("trait", pa.string()), ("content", pa.bool_()), ("n", pa.int64())]))

    counted = pages.select(F.col(html_col).cast("string")).mapInArrow(run, "trait string, content boolean, n long")
    seen = {(r.trait, r.content): r.n for r in counted.groupBy("trait", "content").agg(F.sum("n").alias("n")).collect()}
    if ("", True) not in seen or ("", False) not in seen:
        return {}
    share = lambda trait, content: (seen.get((trait, content), 0) + 1) / (seen["", content] + 2)
    return {trait: log(share(trait, True) / share(trait, False)) for trait, _ in seen if trait}


def evidence(block: Block, forms: dict[str, float] | None = None) -> float:
    """Positive for content, negative for boilerplate.  Without learned
    ``forms``, fixed weights judge the form of a block."""
    if block.hint == -2 or block.hint < 1 and COPYRIGHT.fullmatch(block.text):
        return -6.0
    marked = (4.0 if block.hint > 0 else 0.8) * min(block.hint, 1)
    if forms:  # never enough to lose a part of a marked article
        return marked + max(-2.0, min(2.0, sum(forms.get(trait, 0.0) for trait in _traits(block))))
    size, links = len(block.text), block.linked / len(block.text)
    # Articles list sources and further titles as links.
    score = marked + min(size, 200) / 80 - (2.5 if block.hint > 1 else 4) * links - 0.8
    score += 0.5 * (block.tag in ("p", "pre", "blockquote")) + 0.6 * (block.tag in HEADINGS) - 0.5 * (block.tag == "li")
    return score + 0.4 * (block.text[-1] in SENTENCE_ENDS)


def _edges(found: list[Block]) -> list[tuple[int, int, float]]:
    """Between neighbours in the page, and between those in one parent."""
    out, last = [], {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1].path
            shared = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            out.append((i - 1, i, 1.2 / max(1, len(before) + len(block.path) - 2 * shared - 1)))
        parent = block.path[:-1]
        if parent in last:
            out.append((last[parent], i, 0.4))
        last[parent] = i
    return out


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the source's side."""
    scores, near = list(scores), [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    # A node whose own capacity exceeds all its edges has its side, and its edges count for its neighbours.
    side: list[bool | None] = [None] * len(scores)
    todo = list(range(len(scores)))
    while todo:
        i = todo.pop()
        if side[i] is None and abs(scores[i]) >= sum(near[i].values()):
            side[i] = scores[i] > 0
            for j, weight in near[i].items():
                scores[j] += weight if side[i] else -weight
                del near[j][i]
                todo.append(j)
    free = [i for i, s in enumerate(side) if s is None]
    if free:
        source, sink = len(scores), len(scores) + 1
        room = {i: near[i] for i in free} | {source: {}, sink: {}}
        for i in free:
            room[source][i], room[i][source] = max(scores[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-scores[i], 0.0), 0.0
        reached = _saturate(room, source, sink)
        for i in free:
            side[i] = i in reached
    return side


def _saturate(room: dict[int, dict[int, float]], source: int, sink: int, least: float = 1e-9) -> set[int]:
    """Push flow along shortest paths until none is left; returns the nodes
    that the source still reaches.  ``room`` holds the free capacities."""
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > least and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return set(level)
        ways = {i: iter(list(room[i])) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = path[: next(k for k, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= least) + 1]
                continue
            step = next((j for j in ways[i] if room[i][j] > least and level.get(j) == level[i] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def main_text(html: str | None, forms: dict[str, float] | None = None) -> str:
    """The content blocks of a page, one per line."""
    found = blocks(html or "")
    kept = minimum_cut([evidence(b, forms) for b in found], _edges(found))
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame, html_col: str, text_col: str = "text", forms: dict[str, float] | None = None) -> DataFrame:
    """Append the main text of every page; ``forms`` comes from ``learn_forms``."""
    return append_column(pages, html_col, text_col, "string", lambda: lambda group: [main_text(html, forms) for html in group])
