"""Extract the main text of web pages.

A page is read once as a stream of parser events, which makes blocks of text
(the "lines" of the page). Each block has a text-to-tag ratio; the ratios are
smoothed with a Gaussian along the page, and blocks above a threshold mark the
content region. The region grows to the main element or the articles around
them, or else to the smallest container that holds them all and the title, so
that short paragraphs and headings there stay, and to nothing outside of it.
Within it, blocks of nothing but links and labels stay only if all that follow
each other are above it: a link between paragraphs does, a list of links does not.
Menus, site headers, footers, sidebars, notices, adverts and comments are
recognised by element, role and class name and never count. Where such a name
or a form can also surround the article itself, the text in and around it
decides.

Pages are independent: nothing is shuffled, and a task holds one batch.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.session import prepare

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol optgroup option p pre section summary table tbody tfoot thead title tr ul".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset("annotation aside button canvas datalist dialog footer head iframe input menu nav noframes noscript object script select style svg template textarea title".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Names that mark such elements, as a whole class or id or with words of NAME_FILLERS: "site-footer", but not "no-sidebar".
SKIPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal"
    " nav navbar navigation newsletter notice overlay popup promo promoted promotion recommended related replies respond share sharing sidebar signup"
    " skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
NAME_FILLERS = frozenset(
    "area article articles bar block body bottom box buttons container entry form global header inner item items link links list main page post posts primary"
    " secondary section site slot text title top trail unit wrap wrapper".split()
)
#: Names of parts that readers write; a section named so is never part of the article.
READERS = frozenset("comment comments disqus replies respond".split())
#: Elements whose id can name a part of the page; those of headings, terms and spans are often made from their text.
NAMED_BY_ID = frozenset("div ol section table ul".split())
#: Whether text is skipped: no, because of a class or id, or because of what the element is.
SHOWN, BY_NAME, BY_KIND = 0, 1, 2
#: A new element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Elements that a paragraph or list item can't reach out of.
BOUNDARIES = frozenset("article aside body div footer header main nav ol section table td th ul form blockquote".split())
#: Elements that blocks name as their surroundings; all but the title can be the content region.
CONTAINERS = frozenset("article body div h1 main section td".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Standard deviation of the smoothing, in blocks.
SIGMA = 1.0


def names_skipped_part(name: str) -> bool:
    """Whether a class or id names a part that is skipped, and nothing else."""
    words = {w.lower() for w in _WORD.findall(name)}
    return bool(words & SKIPPED_NAMES) and words <= SKIPPED_NAMES | NAME_FILLERS


@dataclass
class _Block:
    text: str
    tags: int  # tags before and inside it
    container: int
    part: int  # innermost doubtful part, 0 for none
    control: bool  # whether it has no text outside of links and labels


class _Page(HTMLParser):
    """Collects blocks with their containers and the doubtful parts they lie in.

    Containers and parts are numbered in page order and name their parents, so
    that sums over deeply nested elements take one pass.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, int]] = []  # tag, whether its text is skipped, container, doubtful part
        self.n_open: Counter[str] = Counter()
        self.kinds, self.parents = ["body"], [0]
        self.parts, self.part_parents = ["page"], [0]
        self.text: list[str] = []
        self.plain = False
        self.tags = 0
        self.blocks: list[_Block] = []

    def state(self) -> tuple[int, int, int]:
        return self.open[-1][1:] if self.open else (SHOWN, 0, 0)

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, container, part = self.state()
                self.blocks.append(_Block(text, self.tags, container, part, not self.plain))
                self.tags = 0
            self.text, self.plain = [], False

    def skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in SKIPPED:
            return BY_KIND
        if tag == "header":
            return SHOWN if self.n_open["article"] or self.n_open["main"] else BY_KIND
        if tag in {"html", "body", "main", "article"}:
            return SHOWN
        given = dict(attrs)
        if (given.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in given:
            return BY_KIND
        names = (given.get("class") or "").split() + ([given.get("id") or ""] if tag in NAMED_BY_ID else [])
        return BY_NAME if any(names_skipped_part(n) for n in names) else SHOWN

    def close_to(self, depth: int) -> None:
        self.n_open.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.handle_data(" ")
            return
        if tag in BLOCKS:
            self.flush()
        elif tag in {"td", "th"}:
            self.handle_data(" ")
        if tag in VOID:
            return
        ends = CLOSES.get(tag, {"p"} if tag in BLOCKS else frozenset())
        if any(self.n_open[t] for t in ends):
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in ends:
                    self.close_to(depth)
                    break
                if self.open[depth][0] in BOUNDARIES:
                    break
        inherited, container, part = self.state()
        skip, doubt = self.skipped(tag, attrs), ""
        if tag == "form" and inherited == SHOWN:
            doubt = "form"
        elif inherited == BY_NAME and tag in {"article", "main"}:
            inherited, doubt = SHOWN, "article" if tag == "article" else ""
        elif inherited == SHOWN and skip == BY_NAME and tag == "section" and self.n_open["article"]:
            named = " ".join(v or "" for k, v in attrs if k in {"class", "id"}).lower()
            if not {w.lower() for w in _WORD.findall(named)} & READERS:
                skip, doubt = SHOWN, "section"
        if doubt:
            self.parts.append(doubt)
            self.part_parents.append(part)
            part = len(self.parts) - 1
        if tag in CONTAINERS:
            self.kinds.append(tag)
            self.parents.append(container)
            container = len(self.kinds) - 1
        self.open.append((tag, max(inherited, skip), container, part))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        if self.n_open[tag]:
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.state()[0] == SHOWN:
            self.text.append(data)
            self.plain |= not (self.n_open["a"] or self.n_open["label"]) and not data.isspace()


def dense(lengths: np.ndarray, tags: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Blocks whose smoothed text-to-tag ratio exceeds half the spread of the page's ratios."""
    ratio = lengths / np.maximum(tags, 1)
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    padded = np.pad(ratio, reach, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    return smooth >= 0.5 * ratio.std()


def summed(values: list[int], parents: list[int]) -> list[int]:
    """Add to each element's value those of all elements inside it."""
    for n in range(len(values) - 1, 0, -1):
        values[parents[n]] += values[n]
    return values


def without_doubtful(page: _Page) -> list[_Block]:
    """The blocks of a page, without the doubtful parts that aren't part of its article.

    A form stays when it is wrapped around the page: it holds a title, an
    article or a main element, or there is no text outside of forms. An
    article in a part named like a sidebar or comments stays when the page has
    no other article and less text outside. A section of an article that is
    named like a list of links stays unless a fourth of its text is links.
    """
    n_parts = len(page.parts)
    if n_parts == 1:
        return page.blocks
    size, links, main = [0] * n_parts, [0] * n_parts, [0] * n_parts
    in_article = [False]
    for n in range(1, len(page.kinds)):
        in_article.append(page.kinds[n] in {"article", "main", "h1"} or in_article[page.parents[n]])
    for b in page.blocks:
        size[b.part] += len(b.text)
        links[b.part] += len(b.text) * b.control
        main[b.part] += in_article[b.container]
    own_main = main[0]
    outside = size[0]
    size, links, main = (summed(v, page.part_parents) for v in (size, links, main))
    stays = [True]
    for n in range(1, n_parts):
        if page.parts[n] == "form":
            stay = outside == 0 or (main[n] > 0 and own_main == 0)
        elif page.parts[n] == "article":
            stay = own_main == 0 and size[n] > outside
        else:
            stay = 4 * links[n] < size[n]
        stays.append(stay and stays[page.part_parents[n]])
    return [b for b in page.blocks if stays[b.part]]


def content_regions(kinds: list[str], parents: list[int], weight: list[int]) -> list[bool]:
    """Whether each container lies in the main text, given the dense text and titles in each.

    The main text is the main element if it has most, or else all articles.
    Without either, it is the smallest container that holds all dense text.
    """
    articles = [n for n, w in enumerate(weight) if w and kinds[n] in {"article", "main"}]
    if articles:
        first = max(articles, key=lambda n: (weight[n], -n))
        regions = {first} if kinds[first] == "main" else set(articles)
    else:
        regions = {max(n for n, w in enumerate(weight) if w == weight[0] and kinds[n] != "h1")}
    inside: list[bool] = []
    for n, parent in enumerate(parents):
        inside.append(n in regions or (n > 0 and inside[parent]))
    return inside


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks joined by a blank line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    blocks = without_doubtful(page)
    if not blocks:
        return ""
    content = dense(np.array([len(b.text) for b in blocks]), np.array([b.tags for b in blocks])).tolist()
    titles = [False]
    for n in range(1, len(page.kinds)):
        titles.append(page.kinds[n] == "h1" or titles[page.parents[n]])
    weight = [0] * len(page.kinds)
    for b, use in zip(blocks, content):
        if use or titles[b.container]:
            weight[b.container] += len(b.text)
    inside = content_regions(page.kinds, page.parents, summed(weight, page.parents))
    kept: list[str] = []
    for control, run in groupby(zip(blocks, content), key=lambda pair: pair[0].control):
        found = list(run)
        if not control or all(use for _, use in found):
            kept += [b.text for b, _ in found if inside[b.container]]
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace the html column by the page's main text.

    Null, empty and text-free pages give the empty string. Unclosed and stray
    tags are accepted. Other columns stay; one named like ``text_column`` is
    replaced.
    """
    prepare(pages.sparkSession)
    pages = pages if text_column == html_column else pages.drop(text_column)
    at = pages.columns.index(html_column)
    names = [text_column if i == at else c for i, c in enumerate(pages.columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array([main_text(h.as_py()) for h in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return pages.withColumn(html_column, F.col(html_column).cast("string")).mapInArrow(run, pages.withColumnRenamed(html_column, text_column).schema)
