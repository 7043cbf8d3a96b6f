"""Extract the main text of web pages as their maximum-scoring subsequence of words and tags.

A page is a row of words and tags. Words score positive and tags negative, so the best
contiguous run of the row, found in one linear scan, is where much text stands with little
markup: the article. All weights are learned from labelled pages. So are the elements that
never hold main text, such as menus or reader comments. Each of these counts as one tag in
the scan, so that an advert within an article doesn't part it, and its text is left out.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.labelled_pages import PAGES

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|canvas|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",  # a quotation that never ends
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without a bearing on where text belongs; often left open.
_FORMAT = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small strike strong sub sup tt u var".split())
_INLINE = frozenset("span label time data output meter progress button td th".split())
#: Elements that part words, but not blocks.
_SPACE = frozenset("br td th".split())
#: Elements that end an open one of the same kind, unless one of these began since.
_ENDS_LIKE = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"},
}
_ARTICLE = frozenset(("article", "main"))
_MAIN_TEXT = "main-text"
#: Log odds below which an element never holds main text.
_NEVER = -1.0


class Token(NamedTuple):
    """A tag, or text between tags, with the element it stands in."""

    tag: str  # empty for text
    text: str
    element: int
    linked: bool


class Element(NamedTuple):
    parent: int
    features: tuple[str, ...]  # its name and the words of its class, id and role


def read_page(page: str) -> tuple[list[Token], list[Element]]:
    """A page's tags and texts in order, and its elements; the first element is the page itself."""
    tokens, elements, open_ = [], [Element(-1, ())], [("", 0)]
    linked, at = False, 0

    def close(down_to: int) -> None:
        del open_[down_to:]

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            tokens.append(Token("", page[at : found.start()], open_[-1][1], linked))
        at = found.end()
        name = (found[3] or found[6] or "").lower()
        if not name:
            continue
        ends, attributes = bool(found[2] or found[5]), found[4] or found[7] or ""
        if name == "a":
            linked = not ends
        if name not in _FORMAT and name not in _VOID:
            k = len(open_) - 1
            if ends:
                while k and open_[k][0] != name and (name not in _INLINE or open_[k][0] in _INLINE):
                    k -= 1
                if k and open_[k][0] == name:
                    close(k)
            else:
                like, until = (name,), _ENDS_LIKE.get(name)
                if name in ("dt", "dd"):
                    like = ("dt", "dd")
                if until:
                    while k and open_[k][0] not in like and open_[k][0] not in until:
                        k -= 1
                    if open_[k][0] in like:
                        close(k)
                elif name not in _INLINE:  # a block ends an open paragraph
                    while k and open_[k][0] in _INLINE:
                        k -= 1
                    if open_[k][0] == "p":
                        close(k)
                own = [name] if name != "header" or not any(n in _ARTICLE for n, _ in open_) else []
                if name not in ("html", "body", "main"):
                    names = " ".join("".join(n) for n in _NAMES.findall(attributes)).split()
                    # "has-comments" says nothing against an article, "comment" does.
                    names = [n for n in names if name != "article" or _NAME_WORD.fullmatch(n)]
                    own += {w.lower() for n in names for w in _NAME_WORD.findall(n)}
                elements.append(Element(open_[-1][1], tuple(own)))
                open_.append((name, len(elements) - 1))
        tokens.append(Token(name, "", open_[-1][1], linked))
    if at < len(page):
        tokens.append(Token("", page[at:], open_[-1][1], linked))
    return tokens, elements


def _beside_article(elements: list[Element]) -> list[bool]:
    """Whether each element lies outside all articles of a page that has one."""
    inside = [False]
    for e in elements[1:]:
        inside.append(inside[e.parent] or any(f in _ARTICLE for f in e.features[:1]))
    return [any(inside) and not i for i in inside]


@dataclass(frozen=True)
class PageWeights:
    """Log odds of main text for element features, and the scores of tags and words."""

    features: dict[str, float]
    tags: dict[str, float]
    other_tag: float
    word: float
    linked_word: float


def _scanned(tokens: list[Token], elements: list[Element], features: dict[str, float]) -> list[bool]:
    """Which tokens the scan sees one by one: those outside elements that never hold main text."""
    out = [False]
    for e in elements[1:]:
        out.append(out[e.parent] or sum(features.get(f, 0.0) for f in e.features) < _NEVER)
    beside = _beside_article(elements)
    return [not (out[t.element] or beside[t.element]) for t in tokens]


def _labelled(page: str) -> tuple[list[Token], list[Element], list[bool]]:
    """A labelled page without its labels, and which of its tokens are main text."""
    labels, inside = [], False
    for piece in re.split(f"(</?{_MAIN_TEXT}>)", page):
        if piece.endswith(f"{_MAIN_TEXT}>"):
            inside = not piece.startswith("</")
        else:
            labels += [inside] * len(read_page(piece)[0])
    # As comments, the labels part texts where the pieces were parted.
    return *read_page(re.sub(f"</?{_MAIN_TEXT}>", "<!---->", page)), labels


def _chance(counts: Counter, key: object, main: bool) -> float:
    return (counts[key, main] + 1) / (counts[key, True] + counts[key, False] + 2)


def learn_weights(pages: Iterable[str]) -> PageWeights:
    """Learn from pages whose main text lies inside ``<main-text>``.

    Main text speaks for all elements around it. Other text speaks only against the outermost
    element that holds nothing else: the menu, not the list in it.
    """
    read = [_labelled(page) for page in pages]
    within, words = Counter(), Counter()
    for tokens, elements, labels in read:
        around = [[k] for k in range(len(elements))]  # each element and those around it, outermost last
        for k, e in enumerate(elements[1:], 1):
            around[k] += around[e.parent]
        holds = {k for t, main in zip(tokens, labels, strict=True) if main and t.text.strip() for k in around[t.element]}
        for token, main in zip(tokens, labels, strict=True):
            n = len(token.text.split())
            words[main] += n
            for k in around[token.element] if main else [k for k in around[token.element] if k not in holds][-1:]:
                for f in elements[k].features:
                    within[f, main] += n
    prior = math.log((words[True] + 1) / (words[False] + 1))
    features = {f: math.log((within[f, True] + 1) / (within[f, False] + 1)) - prior for f in {f for f, _ in within}}
    tags, words = Counter(), Counter()
    for tokens, elements, labels in read:
        for token, main, scanned in zip(tokens, labels, _scanned(tokens, elements, features), strict=True):
            if scanned and token.tag:
                tags[token.tag, main] += 1
            elif scanned:
                words[token.linked, main] += len(token.text.split())
    return PageWeights(
        features,
        {t: math.log(_chance(tags, t, True)) for t in {t for t, _ in tags}},
        math.log(0.5),
        -math.log(_chance(words, False, False)),
        -math.log(_chance(words, True, False)),
    )


@functools.cache
def default_weights() -> PageWeights:
    """Weights learned from the library's own labelled pages."""
    return learn_weights(PAGES)


def best_run(scores: Iterable[float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the largest sum; empty if no score is positive."""
    best, run, begin, found = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        if run <= 0:
            run, begin = 0.0, k
        run += score
        if run > best:
            best, found = run, (begin, k + 1)
    return found


def main_text(page: str, weights: PageWeights | None = None) -> str:
    """The main text of one page: its blocks in order, one to a line; empty if there is none."""
    weights = weights or default_weights()
    tokens, elements = read_page(page)
    scanned = _scanned(tokens, elements, weights.features)
    scores, before = [], True
    for token, seen in zip(tokens, scanned, strict=True):
        if seen and not token.tag:
            scores.append(len(token.text.split()) * (weights.linked_word if token.linked else weights.word))
        else:  # all of an element that is left out counts as one tag
            scores.append(weights.tags.get(token.tag, weights.other_tag) if seen or before else 0.0)
        before = seen
    begin, end = best_run(scores)
    blocks = [""]
    for token, seen in zip(tokens[begin:end], scanned[begin:end], strict=True):
        if token.tag in _SPACE:
            blocks[-1] += " "
        elif token.tag and token.tag not in _FORMAT and token.tag not in _INLINE:
            blocks.append("")
        elif seen and not token.tag:
            blocks[-1] += html.unescape(token.text)
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extract_main_text(pages: DataFrame, labelled: Iterable[str] = PAGES) -> DataFrame:
    """``page_id, url, text``: the main text of every row's ``html``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. Character references are
    decoded, white space within a block becomes one blank, and blocks are joined by line breaks.
    Nothing else is dropped or cut. A null or empty page, or one without any text of its own, has an
    empty text; null ids and urls stay null. ``labelled`` are the pages to learn from, with their
    main text inside ``<main-text>``.
    """
    weights = learn_weights(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
