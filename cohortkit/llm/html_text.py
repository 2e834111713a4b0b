"""Main text of web pages: flat blocks judged by a decision tree on words and links around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.tables import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|svg|iframe|select|textarea|title)\b(?:[^>"']|"[^"]*"|'[^']*')*> .*? (?:</\1\s*>|\Z)
      | <(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>
      | <[!?][^>]*>""",
    re.DOTALL | re.VERBOSE | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that run inside a line; every other one ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag is often left out: a new one ends the last.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
#: Elements that hold no part of an article's text.
SIDE_ELEMENTS = frozenset("nav header footer aside form button dialog menu".split())
#: Parts of class, id and role names of page furniture.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment comments"
    " consent cookie cookies copyright disqus footer form gdpr header legal login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo promotion recommended related replies reply respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = frozenset(["article", "main"])
#: Words before a name that say what the page has, not what the element is.
HAVING = frozenset("has with without no".split())
#: How firmly an element is page furniture: a form may wrap a whole page, and so may any other element
#: around <main>, but nothing among comments is the article.
WRAPPER, FURNITURE, COMMENTS = 1, 2, 3
MAIN_NAMES = frozenset("article content entry main post story".split())

FEATURES = ("words", "link_share", "words_before", "links_before", "words_after", "links_after", "in_side", "in_main")


@dataclass
class _Block:
    parts: list[str] = field(default_factory=list)
    in_side: bool = False
    in_main: bool = False
    linked: int = 0


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The non-empty text blocks of a page in order, and a row of FEATURES for each."""
    blocks, block = [], _Block()
    open_elements: list[tuple[str, int, bool]] = []
    open_names: Counter[str] = Counter()
    in_link, end = False, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            block.parts.append(text)
            block.linked += len(text.split()) if in_link else 0

    def cut() -> None:
        nonlocal block
        blocks.append(block)
        side, main = open_elements[-1][1:] if open_elements else (0, False)
        block = _Block(in_side=side > 0, in_main=main)

    for found in _MARKUP.finditer(page):
        add(page[end : found.start()])
        end = found.end()
        closing, name = found[2], (found[3] or "").lower()
        if name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        if not name or name in INLINE or name in VOID:
            if name == "hr":
                cut()
            continue
        if closing:
            while open_names[name]:  # an end tag without a start tag closes nothing
                last = open_elements.pop()[0]
                open_names[last] -= 1
                if last == name:
                    break
            in_link = False
        else:
            if name in CLOSED_BY_NEXT and open_elements and open_elements[-1][0] in CLOSED_BY_NEXT:
                if name == open_elements[-1][0] or open_elements[-1][0] == "p":
                    open_names[open_elements.pop()[0]] -= 1
            side, main = open_elements[-1][1:] if open_elements else (0, False)
            if name not in ("html", "body"):
                values = " ".join("".join(x) for x in _NAMES.findall(found[4])) if found[4] else ""
                parts = {x.lower() for x in _NAME_PARTS.findall(values)}
                main = main or name in MAIN_ELEMENTS or bool(parts & MAIN_NAMES)
                if side == WRAPPER and name in MAIN_ELEMENTS or side == FURNITURE and name == "main":
                    side = 0
                if parts & {"comment", "comments"}:
                    side = COMMENTS
                elif name in SIDE_ELEMENTS:
                    side = max(side, WRAPPER if name == "form" else FURNITURE)
                elif parts & SIDE_NAMES and not parts & (MAIN_NAMES | HAVING):
                    side = max(side, FURNITURE)
            open_elements.append((name, side, main))
            open_names[name] += 1
        cut()
    add(page[end:])
    cut()
    kept = [(text, b) for b in blocks if (text := " ".join("".join(b.parts).split()))]
    own = np.zeros((len(kept) + 2, 2))
    for k, (text, b) in enumerate(kept, 1):
        own[k] = len(text.split()), b.linked / len(text.split())
    flags = np.array([(b.in_side, b.in_main) for _, b in kept], dtype=np.float64).reshape(-1, 2)
    return [text for text, _ in kept], np.hstack([own[1:-1], own[:-2], own[2:], flags])


#: Made-up pages to learn from.  Blocks of main text begin with a plus sign.
LABELLED_PAGES = (
    """<header><h1>Harbour News</h1></header><nav><a href=/>Home</a><p><a href=/w>Weather and tides</a></nav>
    <article><h1>+Ferry returns</h1><p>+The ferry is back after two months in the yard, the harbour office said.</p>
    <p>+Good.</p><p>+It sails <a href=/t>every hour</a> until dusk.</p><div class=ad>Buy two lamps and get a third one for
    nothing at all this week only in our shop by the old pier.</div><h2>+Prices</h2><ul><li>+Adults pay four</li><li>+Dogs
    pay one</li></ul><section class=comments><p>I have waited for this since the spring and so has my whole street.</p>
    <p>Finally!</p></section></article><aside><p>Most read</p><a href=/1>Gulls</a></aside><footer>Harbour News, all rights
    reserved</footer>""",
    """<table><tr><td><a href=/a>Index</a> <a href=/b>Map</a> <a href=/c>Links</a></td></tr><tr><td>+My grandfather kept bees
    behind the mill, and he wrote down every swarm he saw in a small green book that I still own.</td></tr><tr><td>+The first
    page is from a cold April, when the hives stood under snow and he thought that they had all died.</td></tr><tr><td>+They
    had not, as it turned out a week later when the sun came round the hill again.</td></tr><tr><td><a href=/n>Next page</a>
    </td></tr><tr><td>Made by hand</td></tr></table>""",
    """<div id=top-menu><a href=/>Start</a></div><div class=cookie-notice>We use cookies to make this site work as well as we
    can, and you can read all about them on a page of their own.</div><main><p>+Mix the flour with the salt and add the water
    slowly.</p><p>+Wait.</p><form>Your name and your address, please, so that we can write to you<button>Send</button></form>
    <p>+Bake it until the crust is <b>dark</b> and sounds hollow when you knock on it.</p></main><div class=sidebar><p>Our
    cook has written three books on bread and teaches in a small school by the river.</p></div>""",
    """<div><a href=/1>One</a></div><div><a href=/2>Two</a></div><div>+Rivers carry sand to the sea in every season, but most
    of it moves in a few days of flood, when the water is brown and fast.</div><div>+Few notice.</div><div>+A dam stops the sand, and the beaches far
    below it slowly grow thin, as people on the coast have seen for years.</div><div><a href=/3>More about rivers, their
    sand and the dams that hold it back in the hills above the coast</a></div><div>Contact</div><div>Imprint</div>""",
    """<article><p>+Yes.</p></article><footer><p>Written by the night desk of the paper, which is always glad to hear from you
    with news and pictures.</p></footer>""",
    """<article><h2>+Links of the week</h2><p>+<a href=/x>A long walk along the old border</a></p><p>+<a href=/y>Owls</a></p>
    </article><nav><p>All of our pages in one list for those who like to see everything at once</p></nav>""",
)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of LABELLED_PAGES."""
    pages = [text_blocks(page) for page in LABELLED_PAGES]
    return np.concatenate([x for _, x in pages]), np.array([t.startswith("+") for texts, _ in pages for t in texts])


@dataclass
class Tree:
    """A leaf holds an answer; any other node sends rows with ``feature`` up to ``cut`` to ``low``."""

    answer: bool = False
    feature: int = -1
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grow(cls, x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
        """Split where the Gini impurity falls most, until a node is pure or ``depth`` is used up."""
        node = cls(answer=bool(y.mean() >= 0.5))
        if depth == 0 or y.all() or not y.any():
            return node
        best = len(y) * y.mean() * (1 - y.mean()) - 1e-9
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for cut in (values[:-1] + values[1:]) / 2:
                low = x[:, feature] <= cut
                impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
                if impurity < best:
                    best, node.feature, node.cut = impurity, feature, cut
        if node.feature >= 0:
            low = x[:, node.feature] <= node.cut
            node.low, node.high = cls.grow(x[low], y[low], depth - 1), cls.grow(x[~low], y[~low], depth - 1)
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.answer)
        low = x[:, self.feature] <= self.cut
        out = np.empty(len(x), dtype=bool)
        out[low], out[~low] = self.low.predict(x[low]), self.high.predict(x[~low])
        return out


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id long, url string, html string), as
    (page_id, url, text): the blocks that ``tree`` (by default one learned from LABELLED_PAGES)
    takes for part of the article, in page order with a blank between them.

    Character references are decoded, and white space within a block becomes one blank.  Null and
    empty pages, and pages without an article, give an empty text.  Broken markup is read as far as
    it goes.  Repeated rows and rows without a page_id stay, and further columns are ignored.
    """
    tree = tree or Tree.grow(*labelled_blocks())

    def main_text(page: str | None) -> str:
        texts, features = text_blocks(page or "")
        return " ".join(text for text, keep in zip(texts, tree.predict(features)) if keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters of every row of ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
