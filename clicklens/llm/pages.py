"""Main text of web pages by boosted trees over the nodes of the document tree.

Each block element gets features of its tag, attribute words, depth, text and link
density and siblings.  Boosted trees give the chance that it holds part of the
article, and a pass over the tree then picks the most likely set of elements in
which none is kept below a dropped one.
"""

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.page_layouts import MARK, labelled_pages
from clicklens.models.trees import BoostSettings, Ensemble, fit_boosted

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
SILENT = frozenset("head title script style template noscript iframe object svg canvas select datalist textarea button".split())
#: Tags that may start within a head; any other one ends it, as </head> can be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Open elements that the start of another one ends, up to the nearest element of the last set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Tags and attribute words that tell parts of a page, one feature for each line.
TAGS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset", "section", "div", "p",
        "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th", "blockquote pre figure figcaption"]
WORDS = ["article content post entry story body text main page", "nav menu navigation breadcrumb breadcrumbs links",
         "ad ads advert advertisement adverts sponsor sponsored promo banner", "footer copyright legal bottom colophon",
         "sidebar aside widget related recommended more", "comment comments reply replies discussion respond",
         "cookie consent notice alert popup modal newsletter subscribe signup gdpr", "header masthead logo top brand",
         "share social follow tags author byline meta", "search login form contact"]
_TAG_GROUP = {t: k for k, group in enumerate(TAGS) for t in group.split()}
_WORD_GROUP = {w: k for k, group in enumerate(WORDS) for w in group.split()}
SETTINGS = BoostSettings(rounds=80, depth=4, learning_rate=0.2, l2=1.0, min_rows=5, seed=1)


def name_words(names: str) -> dict[str, float]:
    """The words of some attribute values, each with its largest share of a name: "discussion" says more than "discussion-of-results"."""
    found: dict[str, float] = {}
    for name in names.split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        for word in words:
            found[word] = max(found.get(word, 0), 1 / len(words))
    return found


class PageTree(HTMLParser):
    """The block elements of a page and its text pieces in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words, self.mark = ["#page"], [-1], [{}], [None]
        self.pieces: list[tuple[int, int, bool, str]] = []  # element, block number, inside a link, text
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.opened: Counter[str] = Counter()  # open elements of each tag
        self.block = self.silent = 0
        self.in_head = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.in_head and tag not in IN_HEAD:
            self._end_head(tag == "body")
        self.in_head |= tag == "head"
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.block += tag == "hr"
            return
        if tag in CLOSES:
            self._end(*CLOSES[tag])
        elif tag not in INLINE:
            self._end({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote", "figure"})
        self.opened[tag] += 1
        if tag in INLINE:
            self.open.append((tag, self.open[-1][1]))
            return
        self.silent += tag in SILENT
        self.block += 1
        named = dict(attrs)
        text = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        self.open.append((tag, len(self.tag)))
        self.tag.append(tag)
        self.parent.append(self.open[-2][1])
        self.words.append(name_words(text))
        self.mark.append(named.get(MARK))

    def _end(self, tags: set[str], until: set[str]) -> None:
        if not any(self.opened[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self._cut(k)
                return
            if self.open[k][0] in until:
                return

    def _end_head(self, whole: bool = False) -> None:
        """End an open head; only if ``whole`` also where another silent element is open in it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == "head":
                self._cut(k)
            elif self.open[k][0] in SILENT and not whole:
                return
        self.in_head = False

    def _cut(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.opened[tag] -= 1
            self.silent -= tag in SILENT
        self.block += any(tag not in INLINE for tag, _ in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._cut(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        if self.in_head and data.strip():
            self._end_head()
        if not self.silent:
            self.pieces.append((self.open[-1][1], self.block, self.opened["a"] > 0, data))

    def features(self) -> np.ndarray:
        """One row of features for each block element."""
        n = len(self.tag)
        chars, linked, stops, tags, paragraphs = (np.zeros(n) for _ in range(5))
        depth, index, alike = np.zeros(n), np.zeros(n), np.zeros(n)
        for node, _, in_link, text in self.pieces:
            size = len(text.strip())
            chars[node] += size
            linked[node] += size * in_link
            stops[node] += text.count(".") + text.count(",")
        own = chars.copy()
        children: list[int] = [0] * n
        kinds: dict[tuple[int, str], int] = {}
        for k in range(1, n):
            depth[k] = depth[self.parent[k]] + 1
            index[k] = children[self.parent[k]]
            children[self.parent[k]] += 1
            kinds[self.parent[k], self.tag[k]] = kinds.get((self.parent[k], self.tag[k]), 0) + 1
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            for total in (chars, linked, stops):
                total[up] += total[k]
            tags[up] += tags[k] + 1
            paragraphs[up] += paragraphs[k] + (self.tag[k] == "p")
            alike[k] = kinds[up, self.tag[k]]
        up = np.maximum(self.parent, 0)
        children_of = np.maximum(np.array(children), 1)
        groups = np.zeros((n, len(TAGS) + len(WORDS)))
        for k in range(n):
            if self.tag[k] in _TAG_GROUP:
                groups[k, _TAG_GROUP[self.tag[k]]] = 1
            for word, share in self.words[k].items():
                if word in _WORD_GROUP:
                    at = len(TAGS) + _WORD_GROUP[word]
                    groups[k, at] = max(groups[k, at], share)
        # What an element lies in: the tags and words of all elements around it.
        around = np.zeros_like(groups)
        for k in range(1, n):
            around[k] = np.maximum(around[self.parent[k]], groups[self.parent[k]])
        return np.column_stack([
            groups, around, depth, np.log1p(chars), np.log1p(own), linked / np.maximum(chars, 1), chars / (tags + 1),
            stops / np.maximum(chars, 1), np.log1p(paragraphs), chars / max(chars[0], 1), index / children_of[up],
            alike, np.log1p((chars[up] - chars) / children_of[up])])

    def kept(self, chance: np.ndarray) -> np.ndarray:
        """The most likely choice of elements in which every kept one has a kept parent."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chance), np.log(1 - chance)
        for k in range(len(chance) - 1, 0, -1):
            keep[self.parent[k]] += max(keep[k], drop[k])
            drop[self.parent[k]] += drop[k]
        chosen = keep > drop
        for k in range(1, len(chance)):
            chosen[k] &= chosen[self.parent[k]]
        return chosen

    def text(self, kept: np.ndarray) -> str:
        """The blocks of the kept elements, white space made single, joined by empty lines."""
        blocks: dict[int, list[str]] = {}
        for node, block, _, data in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(data)
        joined = (" ".join("".join(own).split()) for own in blocks.values())
        return "\n\n".join(b for b in joined if b)

    def labels(self) -> np.ndarray:
        """For a marked page, which elements hold article text."""
        holds = np.zeros(len(self.tag), bool)
        for node, _, _, data in self.pieces:
            marked = node
            while marked > 0 and self.mark[marked] is None:
                marked = self.parent[marked]
            holds[node] |= self.mark[marked] == "1" and bool(data.strip())
        for k in range(len(holds) - 1, 0, -1):
            holds[self.parent[k]] |= holds[k]
        return holds


def fit_page_model(pages: int = 600, seed: int = 0) -> Ensemble:
    """Boosted trees fitted on the elements of generated pages in many layouts."""
    trees = [PageTree(html) for html in labelled_pages(pages, seed)]
    return fit_boosted(np.concatenate([t.features() for t in trees]),
                       np.concatenate([t.labels() for t in trees]).astype(int), SETTINGS)


def extract_text(html: str | None, model: Ensemble) -> str:
    """The article of one page; empty for a null or empty page."""
    return extract_batch([html], model)[0]


def extract_batch(pages: list[str | None], model: Ensemble) -> list[str]:
    """The articles of some pages, whose elements are scored together."""
    trees = [PageTree(html or "") for html in pages]
    if not trees:
        return []
    score = 1 / (1 + np.exp(-model.score(np.concatenate([t.features() for t in trees]))))
    parts = np.split(score, np.cumsum([len(t.tag) for t in trees])[:-1])
    return [t.text(t.kept(p)) for t, p in zip(trees, parts)]


def main_text(spark: SparkSession, html: Column | str, model: Ensemble | None = None) -> Column:
    """The main text of each page."""
    shared = spark.sparkContext.broadcast(model or fit_page_model())

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        step = 256  # pages whose trees are in memory together
        return pd.Series([text for k in range(0, len(pages), step)
                          for text in extract_batch(list(pages[k:k + step]), shared.value)], dtype=object)

    return extract(html)
