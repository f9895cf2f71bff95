"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block tags. A block is described by
its word count and link density, those of the blocks before and after it, the
text that it stands in, and what the tags around it say. Article elements can
hold the story or only teasers beside it, so the text outside them is weighed
against theirs. A decision tree, trained on the labelled blocks in
``labelled_blocks.csv``, tells blocks of the article from menus, notices,
adverts and the like.
"""

from __future__ import annotations

import csv
import html
import io
import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import slices

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "math", "object", "iframe", "canvas",
          "select", "textarea", "button", "datalist", "audio", "video"}
# Elements that a browser reads as plain characters up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
# Elements that begin and end blocks.
BLOCK = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
         "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary", "table",
         "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements around a block that mark the frame of a page, and those that mark its article.
FRAME = {"nav", "footer", "aside", "menu", "dialog", "search"}
ARTICLE = {"article", "main"}
# Elements whose blocks belong together; lists, headings and the like belong to the one around them.
CONTAINER = {"article", "body", "center", "details", "div", "html", "main", "section"}
# Unlinked words from which a block outside article elements counts as running text.
RUNNING_WORDS = 10
# Share of running text outside article elements from which it can be the story, next to the longest of
# them; and from which several article elements, taken together, are only teasers beside it.
STORY_SHARE, TEASER_SHARE = 0.4, 0.6
# Names in class, id and role attributes that speak against the article: such a word itself, after the part of
# the page that it belongs to, or before a piece of a page ("cookie-notice", "post-comments", but not "sidebar-layout").
PART = r"(?:(?:site|page|main|top|bottom|left|right|article|post|entry|global|user|reader)[_-]+)?"
PIECE = (r"(?:[_-]+(?:area|banner|bar|block|box|buttons?|cards?|consent|container|form|group|icons?|inner|items?|label|links?|list|menu"
         r"|message|modal|notice|panel|policy|popup|posts?|row|section|share|sharing|sign-?up|slot|stories|strip|text|title|unit"
         r"|widgets?|wrap(?:per)?|top|bottom|left|right|[0-9]+))*")
FRAME_WORDS = re.compile(
    rf"(?i)(?:^|\s){PART}(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|disclaimer"
    r"|feedback|footer|gdpr|legal|login|masthead|menu|modal|nav\w*|newsletter|notices?|overlay|pagination|pager|paywall|popup"
    r"|promo\w*|recommend\w*|related|replies|respond|search|shar(?:e|ing)|side-?bar|sign-?up|skip|social|sponsor\w*|subscri\w*"
    rf"|tags|toolbar|topbar|widgets?){PIECE}(?=\s|$)")
# Unlinked words from which an element holds the story whatever its name, if no text is left without it.
STORY_WORDS = 40
# An article element is only left out for one of these.
NOT_AN_ARTICLE = re.compile(r"(?i)(?:^|\s)(?:ads?|comments?|promo|related|reply|sponsored|teaser)(?=\s|$)")
SITE_HEADER = re.compile(rf"(?i)(?:^|\s){PART}header(?=\s|$)")

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
MARKED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
HIDING = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true")
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "place", "words_beside", "words_between")
# Values of ``place``: what the tags say of a block.
NOT_MAIN, OPEN, MAIN = 0, 1, 2


def blocks_of(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page, with character references decoded and white space made one space, and their features."""
    texts: list[str] = []
    facts: list[tuple[int, float, bool, int, int, int]] = []
    parts: list[tuple[str, bool]] = []
    # Name, hidden, in frame, and the numbers (0: none) of the element whose name speaks against it, the article and the container.
    open_tags: list[tuple[str, bool, bool, int, int, int]] = []
    named = [0]  # for each such element, the one around it
    links = articles = containers = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join([p for p, _ in parts])).split())
        if text:
            linked = len(" ".join([p for p, link in parts if link]).split())
            words = text.count(" ") + 1
            texts.append(text)
            facts.append((words, min(1.0, linked / words), *(open_tags[-1][2:] if open_tags else (False, 0, 0, 0))))
        parts.clear()

    at, end = 0, len(page)
    while at < end:
        tag = TOKEN.search(page, at)
        hidden = bool(open_tags) and open_tags[-1][1]
        if not hidden and (stop := tag.start() if tag else end) > at:
            parts.append((page[at:stop], links > 0))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            end_block()
        if tag[1]:
            if name == "a":
                links = 0
            if any(name == t[0] for t in open_tags) and name not in EMPTY:
                while open_tags.pop()[0] != name:
                    pass
            continue
        if name == "a":
            links = 1
        if name in EMPTY or (name not in BLOCK and name not in HIDDEN):
            continue
        if open_tags and (name in ("p", "li") and open_tags[-1][0] == name or name in BLOCK and open_tags[-1][0] == "head"):
            open_tags.pop()
        _, was_hidden, frame, against, article, container = open_tags[-1] if open_tags else ("", False, False, 0, 0, 0)
        marks = " ".join(a or b or c for a, b, c in MARKED.findall(tag[3])) if tag[3] else ""
        starts_article = name in ARTICLE
        outside = name == "header" and not article or bool(not article and SITE_HEADER.search(marks))
        naming = NOT_AN_ARTICLE if starts_article else FRAME_WORDS
        framed = frame or name in FRAME or outside
        if name == "form" or name not in ("html", "body") and naming.search(marks):
            named.append(against)
            against = len(named) - 1
        if starts_article and not article:
            article = articles = articles + 1
        if name in CONTAINER:
            container = containers = containers + 1
        open_tags.append((name, was_hidden or name in HIDDEN or bool(tag[3] and HIDING.search(tag[3])), framed, against, article, container))
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.start() if close else end
    end_block()
    return texts, _features(facts, named)


def _named_frame(plain: np.ndarray, against: np.ndarray, named: list[int]) -> np.ndarray:
    """Whether a name around a block makes it part of the frame. Where no running text would be left, the named
    element that holds most of it is the story's, whatever its name."""
    framing = np.arange(len(named)) > 0
    held = np.bincount(against, plain, len(named))
    for i in range(len(named) - 1, 0, -1):
        held[named[i]] += held[i]
    while True:
        inside = framing.copy()
        for i in range(1, len(named)):
            inside[i] |= inside[named[i]]
        largest = int(np.where(framing, held, 0).argmax())
        if held[largest] < STORY_WORDS or not framing[largest] or plain[~inside[against]].sum() >= RUNNING_WORDS:
            return inside[against]
        framing[largest] = False


def _features(facts: list[tuple[int, float, bool, int, int, int]], named: list[int]) -> np.ndarray:
    """One row of ``FEATURES`` for each block; beyond the ends of the page stand empty blocks.

    ``place`` tells blocks of the frame, of an article element and others apart.
    Where the story may stand outside article elements, the text there is open;
    a single article element always counts, as it can't be a list of teasers.
    ``words_beside`` are the unlinked words of the block's container,
    ``words_between`` those of the longest block before or after, whichever is shorter.
    """
    if not facts:
        return np.empty((0, len(FEATURES)))
    own = np.array(facts, float)
    padded = np.vstack([np.zeros((1, 2)), own[:, :2], np.zeros((1, 2))])
    against, article, container = own[:, 3:].astype(int).T
    frame = own[:, 2] > 0
    frame |= _named_frame(np.where(frame, 0, own[:, 0] * (1 - own[:, 1])), against, named)
    plain = np.where(frame, 0, own[:, 0] * (1 - own[:, 1]))
    free = np.where(article, 0, plain)
    outside = free[free >= RUNNING_WORDS].sum()
    held = np.bincount(article, plain)[1:]
    held = held[held > 0]
    story_outside = outside >= STORY_SHARE * (outside + held.max(initial=0))
    only_teasers = len(held) > 1 and outside >= TEASER_SHARE * (outside + held.sum())
    place = np.where(frame, NOT_MAIN, np.where(article, NOT_MAIN if only_teasers else MAIN, OPEN if story_outside else NOT_MAIN))
    before = np.r_[0, np.maximum.accumulate(free)[:-1]]
    after = np.r_[np.maximum.accumulate(free[::-1])[::-1][1:], 0]
    return np.column_stack([own[:, :2], padded[:-2], padded[2:], place, np.bincount(container, plain)[container], np.minimum(before, after)])


class DecisionTree:
    """A binary classification tree grown by Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.label = bool(2 * labels.sum() > len(labels))
        self.feature = -1
        if depth == 0 or labels.min() == labels.max():
            return
        best = self._gini(labels) * len(labels) - 1e-9
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[:-1] + values[1:]) / 2:
                below = rows[:, feature] <= cut
                impurity = sum(self._gini(labels[side]) * side.sum() for side in (below, ~below))
                if impurity < best:
                    best, self.feature, self.cut = impurity, feature, cut
        if self.feature >= 0:
            below = rows[:, self.feature] <= self.cut
            self.below = DecisionTree(rows[below], labels[below], depth - 1)
            self.above = DecisionTree(rows[~below], labels[~below], depth - 1)

    @staticmethod
    def _gini(labels: np.ndarray) -> float:
        share = labels.mean()
        return 2 * share * (1 - share)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.label)
        below = rows[:, self.feature] <= self.cut
        out = np.empty(len(rows), bool)
        out[below], out[~below] = self.below.predict(rows[below]), self.above.predict(rows[~below])
        return out


def train_tree(table: str | None = None) -> DecisionTree:
    """Train on a CSV table with a column for each of ``FEATURES`` and ``main`` (1 for text of the article)."""
    if table is None:
        table = resources.files("quill.llm").joinpath("labelled_blocks.csv").read_text("utf-8")
    rows = list(csv.DictReader(io.StringIO(table)))
    return DecisionTree(np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([int(r["main"]) for r in rows]))


def main_text(page: str, tree: DecisionTree) -> str:
    texts, features = blocks_of(page)
    return "\n".join([t for t, keep in zip(texts, tree.predict(features)) if keep]) if texts else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """``id_col, *keep, text`` for every page; blocks are joined by one line feed.

    A null or empty page, and one without an article, has an empty text.
    Unclosed and misplaced tags are read as they stand.
    """
    tree = train_tree()
    names = [id_col, *keep]
    rows = pages.select(*names, F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pa.array([main_text(page, tree) for page in batch["text"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
