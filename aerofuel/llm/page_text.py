"""Main text of web pages from shallow features of flat text blocks.

A page is read as a sequence of text blocks.  Each is described by its word
count and link density, those of its neighbours, and whether the markup around
it names an article or page furniture; a decision tree trained on a small
labelled table then keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements that don't start or end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
FORMULA = frozenset("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
                    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("script style head title noscript template iframe object svg canvas audio video select textarea "
                    "button option datalist".split())
# What can stand in a head; its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
FURNITURE = frozenset("nav footer aside menu dialog".split())
FURNITURE_NAME = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscri\w*|signup|login|search|side-?bar|widget|menu|nav\w*|breadcrumbs?|foot\w*|head|header|masthead|comments?|respond|replies|"
    r"disqus|related|recommend\w*|share|sharing|social|pagination|pager|toolbar|copyright|legal|disclaimer)(?:$|[\s_-])")
# Inside an article most of these words also name parts of it ("entry-header", "related-work"); only these whole names don't.
FOREIGN_NAME = re.compile(
    r"(?i)(?:ads?|ad[_-](?:box|slot|unit|banner|block|container|wrapper)|advert(?:s|isements?)?|sponsored(?:[_-](?:content|links?|posts?))?|"
    r"comments?(?:[_-](?:list|area|section|form|thread|body|content|respond))?|respond|replies|disqus(?:_thread)?|"
    r"(?:share|sharing|social)(?:[_-](?:bar|box|buttons?|icons?|links?|tools?))?|newsletter(?:[_-](?:box|form|signup))?|"
    r"related[_-](?:articles?|links?|posts?|stories)|cookie[_-](?:banner|consent|notice)|popup|modal|breadcrumbs?|pagination|pager|"
    r"side-?bar|widgets?|toolbar|copyright|subscribe|(?:login|search|signup|subscribe)[_-](?:bar|box|form))")
WHOLE_NAME = re.compile(r"(?i)(?:(?:site|page|main|top|global)[_-])?(?:nav(?:bar|igation)?|menu|header|footer|masthead|banner)")
FURNITURE_ROLE = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
WHITE_SPACE = re.compile(r"\s+")

# Labelled blocks: words, link density, the same of the block before and after,
# place (1 in an article, 0.5 in a part of one whose name could also be that of page
# furniture, -1 in page furniture, 0 not told), 1 for main text.  Links that stand
# alone in an article belong to it; in a part named like page furniture they don't.
EXAMPLES = np.array([
    (6, 1.0, 0, 0, 4, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (12, 0, 1, 1.0, 9, 0, -1, 0), (35, 0, 80, 0, 0, 0, -1, 0),
    (60, 0, 40, 0, 12, 0.1, -1, 0), (90, 0.1, 70, 0, 65, 0, -1, 0), (18, 0.3, 55, 0, 0, 0, -1, 0), (3, 0, 2, 0, 1, 0, -1, 0),
    (10, 0, 6, 1.0, 90, 0, 1, 1), (80, 0, 10, 0, 65, 0.05, 1, 1), (2, 0, 95, 0, 40, 0, 1, 1), (1, 0, 1, 0, 1, 0, 1, 1),
    (45, 0.1, 2, 0, 0, 0, 1, 1), (3, 0, 1, 1.0, 3, 0, 1, 1), (25, 0.4, 60, 0, 30, 0, 1, 1), (1, 0, 60, 0, 20, 1.0, 1, 1),
    (5, 1.0, 70, 0, 6, 1.0, 1, 1), (4, 1.0, 5, 1.0, 3, 1.0, 1, 1), (9, 0.9, 8, 1.0, 0, 0, 1, 1), (7, 1.0, 4, 1.0, 50, 0, 1, 1),
    (9, 0, 0, 0, 85, 0, 0.5, 1), (2, 0, 70, 0, 60, 0, 0.5, 1), (75, 0.05, 2, 0, 40, 0, 0.5, 1), (24, 0.3, 50, 0, 9, 0, 0.5, 1),
    (6, 0.6, 60, 0, 5, 1.0, 0.5, 0), (12, 0.6, 4, 1.0, 0, 0, 0.5, 0), (3, 1.0, 70, 0, 4, 1.0, 0.5, 0), (30, 0.7, 8, 1.0, 55, 0, 0.5, 0),
    (3, 1.0, 0, 0, 4, 1.0, 0, 0), (2, 1.0, 3, 1.0, 2, 1.0, 0, 0), (14, 0.8, 5, 1.0, 12, 0.7, 0, 0), (30, 0.6, 9, 1.0, 7, 1.0, 0, 0),
    (70, 0, 8, 0, 55, 0, 0, 1), (40, 0.05, 60, 0, 75, 0.1, 0, 1), (120, 0.1, 4, 1.0, 3, 0, 0, 1), (22, 0, 50, 0, 5, 0, 0, 1),
    (18, 0.1, 45, 0, 30, 0, 0, 1), (9, 0, 70, 0, 64, 0, 0, 1), (6, 0, 48, 0, 90, 0, 0, 1), (11, 0, 3, 0, 85, 0, 0, 1),
    (5, 0, 2, 0, 3, 0, 0, 0), (7, 0, 4, 1.0, 2, 1.0, 0, 0), (4, 0, 9, 1.0, 6, 0.5, 0, 0), (8, 0.2, 5, 0.4, 0, 0, 0, 0),
    (10, 0, 6, 0, 4, 0, 0, 0), (3, 0, 0, 0, 5, 1.0, 0, 0), (26, 0, 2, 0, 4, 0, 0, 1), (33, 0.2, 6, 0, 12, 0, 0, 1),
])


# The place of what may be page furniture, or a wrapper around the whole page: named like "has-sidebar", or a form.
UNSURE = -0.5


def _named_place(tag: str, attrs: list[tuple[str, str | None]], place: float) -> float:
    """The place of an element by its class and id, if the element around it has ``place``."""
    names = [(k, n) for k, v in attrs if k in ("class", "id") and v for n in v.split()]
    if tag in ("html", "body", "article", "main") and place <= 0 or not names:
        return place
    # The ids of headings and sections are often made from their titles.
    if place > 0 and any(FOREIGN_NAME.fullmatch(n) for k, n in names if k == "class" or tag == "div"):
        return -1
    if any(FOREIGN_NAME.fullmatch(n) or WHOLE_NAME.fullmatch(n) for _, n in names):
        return 0.5 if place > 0 else -1
    if FURNITURE_NAME.search(" ".join(n for _, n in names)):
        return 0.5 if place > 0 else UNSURE
    return place


class _Blocks(HTMLParser):
    """Collects (text, words, link density, place) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, float]] = []
        self.open: list[tuple[str, float, bool]] = []  # name, place and whether text counts, for open elements
        self.text: list[str] = []
        self.linked: list[str] = []
        self.links = self.notes = 0

    def _end_block(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            words = text.count(" ") + 1
            self.blocks.append((text, words, min(1.0, len("".join(self.linked).split()) / words),
                                self.open[-1][1] if self.open else 0))
        self.text, self.linked = [], []

    def _end_head(self, tag: str = "") -> None:
        """Close an open head before a body, or before anything else that can't stand in it."""
        if tag == "body":
            del self.open[next((i for i, x in enumerate(self.open) if x[0] == "head"), len(self.open)):]
        elif tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self._end_block()
            return
        if tag in INLINE or tag in FORMULA:
            self.links += tag == "a"
            self.notes += tag.startswith("annotation")
            return
        self._end_block()
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        place, shown = self.open[-1][1:] if self.open else (0, True)
        if tag in NO_TEXT:
            shown = False
        if place > -1:
            role = next((v for k, v in attrs if k == "role" and v), "")
            named = _named_place(tag, attrs, place)
            if tag in FURNITURE or role in FURNITURE_ROLE or tag == "header" and place <= 0 or named == -1:
                place = -1
            elif tag in ("article", "main") or role in ("main", "article"):
                place = 1
            elif tag == "form":
                place = -1 if place > 0 else UNSURE
            else:
                place = named
        self.open.append((tag, place, shown))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in FORMULA:
            self.links -= tag == "a" and self.links > 0
            self.notes -= tag.startswith("annotation") and self.notes > 0
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        self._end_block()
        if at is not None:
            del self.open[at:]
            self.links = self.notes = 0

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.notes and (not self.open or self.open[-1][2]):
            self.text.append(data)
            if self.links:
                self.linked.append(f"{data} ")


def text_blocks(html: str) -> list[tuple[str, int, float, float]]:
    """Text, word count, link density and place of each block, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A classification tree by Gini impurity: (feature, cut, at or below, above), or the share of ones in a leaf."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= cut
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, cut, low
    if best is None:
        return float(y.mean())
    _, feature, cut, low = best
    return feature, float(cut), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def with_all_neighbours(examples: np.ndarray) -> np.ndarray:
    """The examples, with those whose markup tells their place repeated beside the neighbours of all others."""
    told = np.repeat(examples[examples[:, 6] != 0], len(examples), axis=0)
    told[:, 2:6] = np.tile(examples[:, 2:6], (len(told) // len(examples), 1))
    return np.concatenate([examples, told])


def _is_main(tree: tuple | float, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if features[feature] <= cut else high
    return tree >= 0.5


def main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks of a page that the tree keeps, with an empty line between them; empty if there are none.

    What may be page furniture counts as such, unless nothing of the page is left then.
    """
    blocks = text_blocks(html or "")
    shape = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    for unsure in (-1, 0):
        kept = [b[0] for i, b in enumerate(blocks) if _is_main(
            tree, (*shape[i + 1], *shape[i], *shape[i + 2], unsure if b[3] == UNSURE else b[3]))]
        if kept:
            break
    return "\n\n".join(kept)


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text", examples: np.ndarray = EXAMPLES) -> DataFrame:
    """``pages`` with the main text of each whole page in place of its markup.

    White space inside a block becomes one blank, and two line feeds stand
    between blocks; a null page gives an empty text.  ``examples`` is the
    labelled table the tree is trained on; another column named ``text_column``
    is replaced.
    """
    kept = pages if text_column == html_column else pages.drop(text_column)
    table = with_all_neighbours(examples)
    tree = grow_tree(table[:, :-1], table[:, -1])
    schema = T.StructType([f for f in kept.schema if f.name != html_column] + [T.StructField(text_column, T.StringType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = [main_text(h, tree) for h in f.pop(html_column)]
            yield f.assign(**{text_column: texts})

    return kept.mapInPandas(run, schema)
