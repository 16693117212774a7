"""The main text of web pages, from flat blocks of text.

A page becomes a row of text blocks, cut at block elements.  Each block is
described by its words, the share of them in links, the same of the blocks
before and after it, and the kind of element around it; a decision tree trained
on a small table of labelled blocks says which ones are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estate_analytics.llm.arrays import slices

# Elements whose whole content is no text of the page.
SILENT = "script style noscript template svg math iframe object title textarea select".split()
# Those of them that hold plain text, so only their own closing tag ends them.
PLAIN = set("script style noscript iframe title textarea".split())
# Elements that end one block and begin another.
BLOCKS = set(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements around a block that speak against it, and for it.
BESIDE = set("nav footer aside form header menu button dialog".split())
ARTICLE = set("article main".split())
# What the class, id or role of such an element calls it, and what may stand beside that in the
# same name: "site-footer" is a footer, but "has-sidebar" and "with-nav" are no such element.
KINDS = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|feedback"
    r"|footer|gdpr|header|menu|nav[a-z]*|newsletter|notice|popup|promo[a-z]*|related|replies|share|sharing|sidebar"
    r"|social|sponsor[a-z]*|subscribe|toolbar|widget)"
)
PLACES = (
    r"(?:article|articles|area|bar|block|bottom|box|button|buttons|column|container|desktop|entry"
    r"|fixed|form|global|google|group|icons|inner|item|items|js|left|links?|list|lower|main|media"
    r"|mobile|module|page|panel|post|posts|primary|right|secondary|section|side|signup|site|slot"
    r"|sticky|stories|story|sub|text|the|thread|top|unit|upper|user|wrap|wrapper|\d+)"
)
BESIDE_NAME = re.compile(
    rf"(?!(?:article|entry|post|story)[-_]+header)(?:{PLACES}[-_]+)*{KINDS}\d*"
    rf"(?:[-_]+(?:{PLACES}|{KINDS}))*"
)
# What stands in a tag after its name; a quote opens a value only after "=".
ATTRIBUTES = (
    r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')|=(?!\s*(?:\"[^\"]*\"|'[^']*')))*"
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>{ATTRIBUTES})>",
    re.S,
)
# The tags of each silent element, to find where it ends.
SILENT_TAGS = {
    name: re.compile(
        rf"<!--.*?-->|<(?P<close>/?){name}(?=[\s/>]){ATTRIBUTES}>"
        if name not in PLAIN
        else rf"<(?P<close>/){name}(?=[\s/>])[^>]*>",
        re.I | re.S,
    )
    for name in SILENT
}
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Labelled blocks: words, share of words in links, words and link share of the block
# before, words and link share of the block after, inside an element that is beside
# the article (1), inside an article element (1), heading (1); last, main text (1).
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 0),
    (2, 1.0, 1, 1.0, 7, 0.0, 1, 0, 0, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0, 0),
    (40, 0.0, 8, 0.0, 35, 0.1, 1, 1, 0, 0),
    (6, 0.0, 60, 0.0, 80, 0.0, 1, 1, 0, 0),
    (25, 0.0, 30, 0.0, 0, 0.0, 1, 0, 0, 0),
    (70, 0.0, 20, 0.0, 0, 0.0, 1, 0, 0, 0),
    (8, 0.0, 9, 0.0, 40, 0.0, 0, 1, 1, 1),
    (2, 0.0, 90, 0.0, 50, 0.0, 0, 1, 1, 1),
    (1, 0.0, 30, 0.0, 1, 0.0, 0, 1, 0, 1),
    (1, 0.0, 1, 0.0, 14, 0.0, 0, 1, 0, 1),
    (12, 0.0, 9, 0.0, 6, 0.0, 0, 1, 0, 1),
    (3, 1.0, 45, 0.0, 60, 0.0, 0, 1, 0, 1),
    (150, 0.05, 10, 0.0, 200, 0.0, 0, 1, 0, 1),
    (60, 0.3, 80, 0.0, 3, 0.0, 0, 1, 0, 1),
    (6, 0.0, 0, 0.0, 4, 0.3, 0, 1, 1, 1),
    (30, 0.0, 8, 0.0, 12, 0.5, 0, 1, 0, 1),
    (20, 0.0, 3, 1.0, 9, 1.0, 0, 1, 0, 1),
    (65, 0.0, 50, 0.0, 1, 1.0, 0, 1, 0, 1),
    (28, 0.0, 70, 0.0, 2, 1.0, 0, 1, 0, 1),
    (7, 0.0, 35, 0.0, 1, 1.0, 0, 1, 0, 1),
    (2, 0.0, 40, 0.0, 3, 1.0, 0, 1, 0, 1),
    (3, 0.0, 0, 0.0, 1, 1.0, 0, 1, 1, 1),
    (5, 1.0, 30, 0.0, 2, 1.0, 0, 1, 0, 1),
    (9, 0.0, 1, 1.0, 4, 0.0, 0, 1, 1, 1),
    (4, 0.0, 2, 1.0, 3, 0.0, 0, 1, 1, 1),
    (3, 0.0, 1, 1.0, 1, 1.0, 0, 1, 0, 1),
    (50, 0.0, 1, 1.0, 2, 1.0, 0, 1, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0, 1),
    (45, 0.0, 7, 0.0, 60, 0.0, 0, 0, 0, 1),
    (80, 0.0, 60, 0.0, 5, 0.4, 0, 0, 0, 1),
    (90, 0.1, 45, 0.0, 30, 0.0, 0, 0, 0, 1),
    (25, 0.0, 70, 0.0, 40, 0.0, 0, 0, 0, 1),
    (18, 0.0, 30, 0.0, 4, 0.0, 0, 0, 0, 1),
    (5, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1, 1),
    (7, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1, 1),
    (4, 0.0, 50, 0.0, 45, 0.0, 0, 0, 0, 1),
    (55, 0.0, 60, 0.0, 1, 1.0, 0, 0, 0, 1),
    (24, 0.0, 45, 0.0, 3, 1.0, 0, 0, 0, 1),
    (35, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0, 1),
    (60, 0.0, 2, 1.0, 5, 0.0, 0, 0, 0, 1),
    (1, 0.0, 0, 0.0, 1, 0.0, 0, 0, 1, 1),
    (1, 0.0, 1, 0.0, 2, 0.0, 0, 0, 0, 1),
    (2, 0.0, 1, 0.0, 0, 0.0, 0, 0, 0, 1),
    (6, 0.0, 4, 0.0, 9, 0.0, 0, 0, 0, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0, 0),
    (20, 0.9, 6, 1.0, 5, 0.8, 0, 0, 0, 0),
    (30, 0.7, 25, 0.8, 3, 1.0, 0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0, 0),
    (2, 0.0, 2, 0.0, 3, 1.0, 0, 0, 0, 0),
    (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0),
    (2, 1.0, 40, 0.0, 1, 1.0, 0, 0, 0, 0),
    (6, 1.0, 1, 1.0, 50, 0.0, 0, 0, 0, 0),
    (8, 1.0, 60, 0.0, 45, 0.0, 0, 0, 0, 0),
    (3, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0),
)


class Block(NamedTuple):
    """One block of text and what is known of its place."""

    text: str
    linked: int
    words: int
    beside: bool
    article: bool
    heading: bool


class Element:
    """An open element; ``beside`` if it holds something else than the article."""

    def __init__(self, name: str, beside: bool) -> None:
        self.name = name
        self.beside = beside


def open_frames(
    blocks: list[Block], around: list[list[Element]], articles: list[list[Element]]
) -> None:
    """Finds the elements that frame the article, and marks them as not beside it.

    ``around`` has the open elements of each block, ``articles`` those beside the
    article that are open around each article or main element.  The one with the
    fewest of them is the article; others may be comments or related stories.
    Without any, a form with over half of the page's words is its frame.
    """
    fixed = BESIDE - {"form"}
    framed = [x for x in articles if not any(element.name in fixed for element in x)]
    frames = min(framed, key=len, default=[])
    if not framed:
        held: Counter = Counter()
        for block, elements in zip(blocks, around, strict=True):
            held.update({x: block.words for x in elements if x.name == "form"})
        total = sum(block.words for block in blocks)
        frames = [x for x, words in held.items() if 2 * words > total]
    for element in frames:
        element.beside = False


def silent_end(page: str, name: str, at: int) -> int:
    """Where the silent element ends whose opening tag ends at ``at``.

    Without a closing tag, plain text goes on to the end of the page, and of
    other elements only the opening tag is left out.
    """
    depth = 1
    for tag in SILENT_TAGS[name].finditer(page, at):
        if tag["close"]:
            depth -= 1
        elif tag["close"] is not None and not tag[0].endswith("/>"):
            depth += 1
        if not depth:
            return tag.end()
    return len(page) if name in PLAIN else at


def text_blocks_of(page: str) -> list[Block]:
    """The page's blocks in order; unclosed and stray tags do no harm."""
    blocks: list[Block] = []
    texts: list[str] = []
    linked_texts: list[str] = []
    open_elements: list[Element] = []
    around: list[list[Element]] = []
    articles: list[list[Element]] = []
    links, at = 0, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            names = [x.name for x in open_elements]
            around.append(open_elements.copy())
            blocks.append(
                Block(
                    text,
                    len(html.unescape(" ".join(linked_texts)).split()),
                    len(text.split()),
                    False,
                    any(name in ARTICLE for name in names),
                    any(re.fullmatch("h[1-6]", name) for name in names),
                )
            )
        texts.clear()
        linked_texts.clear()

    def take(text: str) -> None:
        texts.append(text)
        if links:
            linked_texts.append(text)

    while token := TOKEN.search(page, at):
        take(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            if token[0].startswith("<![CDATA["):
                take(html.escape(token[0][9:-3]))
            continue
        if name in BLOCKS:
            close_block()
        if token["close"]:
            if name == "a":
                links = 0
            depth = next(
                (i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].name == name),
                None,
            )
            if depth is not None:
                del open_elements[depth:]
        elif name in SILENT:
            if name not in ("svg", "math") or not token["rest"].endswith("/"):
                at = silent_end(page, name, at)
        elif name == "a":
            links = 1
        elif name in BLOCKS - EMPTY or name in BESIDE:
            if name == "p" or name == "li":
                # A new one ends the one before it.
                while open_elements and open_elements[-1].name == name:
                    open_elements.pop()
            if name in ARTICLE:
                articles.append([x for x in open_elements if x.beside])
            named = re.sub("[\"']", " ", " ".join(NAMED.findall(token["rest"]))).lower().split()
            beside = name in BESIDE or (
                name not in ("html", "body", "article", "main")
                and any(map(BESIDE_NAME.fullmatch, named))
            )
            # A header inside the article holds its heading.
            if name == "header" and any(x.name in ARTICLE for x in open_elements):
                beside = False
            open_elements.append(Element(name, beside))
    take(page[at:])
    close_block()
    open_frames(blocks, around, articles)
    return [
        block._replace(beside=any(x.beside for x in elements))
        for block, elements in zip(blocks, around, strict=True)
    ]


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block, as in ``LABELLED_BLOCKS`` without the label."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in blocks]).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.beside, b.article, b.heading) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, around[:-2], around[2:], place])


class Node(NamedTuple):
    """A split of a decision tree, or a leaf with its answer."""

    feature: int
    limit: float
    low: Node | bool
    high: Node | bool


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> Node | bool:
    """A decision tree that separates the labelled rows with the least Gini impurity."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(x.size * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, float(limit)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    parts = (grow_tree(rows[x], labels[x]) for x in (low, ~low))
    return Node(feature, limit, *parts)


def classify(tree: Node | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's answer for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.feature] <= tree.limit
    return np.where(low, classify(tree.low, rows), classify(tree.high, rows))


def main_text(page: str, tree: Node | bool) -> str:
    """The article's blocks, one a line."""
    blocks = text_blocks_of(page)
    chosen = classify(tree, features(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, chosen, strict=True) if keep)


def extract_main_text(df: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``df`` with the main text of each page instead of its HTML.

    NULL and empty pages, and pages without an article, have the empty text.
    """
    table = np.array(LABELLED_BLOCKS, float)
    tree = grow_tree(table[:, :-1], table[:, -1])
    others = [x for x in df.columns if x not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [main_text(x or "", tree) for x in batch.column(0).to_pylist()]
            columns = [*batch.columns[1:], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*others, target])

    kinds = df.select(*others, df[source].cast("string").alias(target)).schema
    return df.select(source, *others).mapInArrow(run, kinds)
