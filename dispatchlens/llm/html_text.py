"""Main-text extraction by host consensus.

Pages of one host share a layout.  Each page names the container that holds
its whole article by a generalised path of tags and classes; the
host's pages vote, weighted by their text, and every page is then read again
through its host's winning path.  A page without that container falls back
on its own best one.

What stands around an article is told by what it holds.  Names of tags and
classes only raise a suspicion: a form around the whole page, the header of
an article or a section on search algorithms stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import stored
from dispatchlens.llm.urls import split_url

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?][^>]*>""", re.DOTALL
)
_LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
CONTAINERS = frozenset("html body main article section div td table center".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary tbody tfoot th thead tr ul".split()
)
#: Containers that a page itself marks as its article.
ARTICLES = frozenset(["article", "main"])
#: Elements that belong to the article even where its longest part has a container of its own.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
#: An open element of the first kind ends where one of the second kind begins.
IMPLIED_END = {
    "p": frozenset("address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}
#: Elements that never hold running text of the article.
ASIDE_TAGS = frozenset("head nav aside script style noscript template iframe button select textarea svg menu dialog".split())
#: Elements, and words in class, id and role, that often stand around an article.
SUSPECT_TAGS = frozenset(["header", "footer", "form"])
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promotion recommended related replies reply respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say where or how an element is laid out, not what it is about.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons center col column container content count fixed form group inner item "
    "items left level link links list main message middle module outer overlay page panel policy posts region right row "
    "section signup site slot small thread title top unit wrap wrapper".split()
)
#: Words for the article itself; its header belongs to it.
ARTICLE_WORDS = frozenset("article entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Suspect:
    """An element that may stand around the article, and what it was found to hold."""

    parent: int
    reason: str  # "form", "header" of an article, "named" after an aside, or "hinted" at by a part of its name
    chars: int = 0
    linked: int = 0  # characters in links
    headed: bool = False
    titled: bool = False  # holds the page's main heading

    def stays(self, all_chars: int) -> bool:
        most = 2 * self.chars > all_chars
        if self.reason == "form":
            return most
        if self.reason == "header":
            return self.headed
        return most and self.titled or self.reason == "hinted" and 2 * self.linked < self.chars


@dataclass
class Page:
    """Text pieces of a page in order, each with the container it stands in."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    pieces: list[tuple[int, str]] = field(default_factory=list)
    articles: set[int] = field(default_factory=set)
    prose: set[int] = field(default_factory=set)  # containers with headings or paragraphs of their own

    def best_path(self) -> tuple[str, int]:
        """Path of the container that holds the whole article, and its text length.

        The search steps down to a child that holds nine tenths of its
        parent's text.  It ends at the element marked as the article; without
        one, where the next step would leave a heading or paragraph behind.
        """
        held, prose = [0] * len(self.paths), [int(k in self.prose) for k in range(len(self.paths))]
        for container, text in self.pieces:
            held[container] += len(text)
        for k in range(len(held) - 1, 0, -1):
            held[self.parents[k]] += held[k]
            prose[self.parents[k]] += prose[k]
        steps = [0]
        while True:
            inside = [k for k in range(steps[-1] + 1, len(held)) if self.parents[k] == steps[-1]]
            largest = max(inside, key=held.__getitem__, default=None)
            if largest is None or not held[largest] or 10 * held[largest] < 9 * held[steps[-1]]:
                break
            steps.append(largest)
        whole = [k for k in steps if k in self.articles] or [k for k, below in pairwise(steps) if prose[k] > prose[below]] or steps[-1:]
        return self.paths[whole[0]], held[whole[0]]

    def text(self, path: str) -> str | None:
        """Text of all containers at ``path``, or None where the page has none."""
        inside = [p == path for p in self.paths]
        if not any(inside):
            return None
        for k, parent in enumerate(self.parents):
            inside[k] = inside[k] or (parent >= 0 and inside[parent])
        return " ".join("".join(t for container, t in self.pieces if inside[container]).split())


def _suspicion(tag: str, labels: list[str], in_article: bool) -> str:
    """Why an element may stand around the article: a reason of :class:`Suspect`, or nothing."""
    if tag in ("html", "body", "p", "pre") or tag in HEADINGS:
        return ""
    if tag == "form":
        return "form"
    if tag in SUSPECT_TAGS:
        return "header" if tag == "header" and in_article else "named"
    found = ""
    for label in " ".join(labels).split():
        words = {w.lower() for w in _TOKENS.findall(label)[:1 if tag in ARTICLES else None]}
        others = words - ASIDE_WORDS
        if len(others) == len(words):
            continue
        if "header" in words and others & ARTICLE_WORDS:
            return "header"
        if others <= LAYOUT_WORDS:
            return "named"
        found = "hinted"
    return found


def parse_page(html: str) -> Page:
    """Read markup, well-formed or not, into the text pieces of everything that belongs to the article or may do so."""
    page = Page()
    suspects: list[Suspect] = []
    pieces: list[tuple[int, str, int, bool]] = []  # container, text, suspect or -1, whether a heading or paragraph holds it
    stack: list[tuple[str, int, int]] = [("", 0, -1)]
    skip_from = 0  # depth of the element set aside, or 0
    at = 0

    def close(depth: int) -> None:
        nonlocal skip_from
        del stack[depth:]
        if depth <= skip_from:
            skip_from = 0

    def add(text: str) -> None:
        _, container, suspect = stack[-1]
        prose = False
        if text.strip():
            prose = next((tag for tag, *_ in reversed(stack) if tag in PROSE or tag in CONTAINERS), "") in PROSE
            if suspect >= 0:
                tags = {tag for tag, *_ in stack}
                held = suspects[suspect]
                held.linked += len(text) * ("a" in tags)
                held.headed |= not HEADINGS.isdisjoint(tags)
                held.titled |= "h1" in tags or "main" in tags
        pieces.append((container, text, suspect, prose))

    def open_depth(tag: str) -> int:
        return next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)

    while match := _MARKUP.search(html, at):
        if match.start() > at and not skip_from:
            add(unescape(html[at:match.start()]))
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in BLOCKS and not skip_from:
            pieces.append((stack[-1][1], " ", stack[-1][2], False))
        if match[1]:
            if depth := open_depth(tag):
                close(depth)
            continue
        for k in range(len(stack) - 1, 0, -1):
            if tag in IMPLIED_END.get(stack[k][0], ()):
                close(k)
                break
            if stack[k][0] in CONTAINERS or stack[k][0] in ("ul", "ol", "dl", "select"):
                break
        if tag in VOID:
            continue
        _, container, suspect = stack[-1]
        if not skip_from:
            labels = {}
            if match[3]:
                for name, *values in _LABELS.findall(match[3]):
                    labels.setdefault(name.lower(), "".join(values))
            if tag in ASIDE_TAGS:
                skip_from = len(stack)
            elif tag in SUSPECT_TAGS or labels:
                if reason := _suspicion(tag, list(labels.values()), container in page.articles or any(t in ARTICLES for t, *_ in stack)):
                    suspects.append(Suspect(suspect, reason))
                    suspect = len(suspects) - 1
            if tag in CONTAINERS:
                classes = sorted({re.sub(r"\d+", "", c) for c in labels.get("class", "").split()})
                page.paths.append("/".join([page.paths[container], ".".join([tag, *classes])]))
                page.parents.append(container)
                container = len(page.paths) - 1
                if tag in ARTICLES:
                    page.articles.add(container)
        stack.append((tag, container, suspect))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            if not skip_from:
                pieces.append((container, html[at:end.start() if end else len(html)], suspect, False))
            at = end.end() if end else len(html)
            close(len(stack) - 1)
    if not skip_from:
        add(unescape(html[at:]))
    _settle(page, pieces, suspects)
    return page


def _settle(page: Page, pieces: list[tuple[int, str, int, bool]], suspects: list[Suspect]) -> None:
    """Give the page the pieces that stay once every suspect is judged by all it holds."""
    total = 0
    for _, text, suspect, _ in pieces:
        chars = len(text.strip())
        total += chars
        if suspect >= 0:
            suspects[suspect].chars += chars
    for held in reversed(suspects):  # inner elements come after those around them
        if held.parent >= 0:
            outer = suspects[held.parent]
            outer.chars, outer.linked = outer.chars + held.chars, outer.linked + held.linked
            outer.headed, outer.titled = outer.headed or held.headed, outer.titled or held.titled
    stays: list[bool] = []
    for held in suspects:
        stays.append(held.stays(total) and (held.parent < 0 or stays[held.parent]))
    for container, text, suspect, prose in pieces:
        if suspect < 0 or stays[suspect]:
            page.pieces.append((container, text))
            if prose:
                page.prose.add(container)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each ``host``, over all its pages (``host``, ``html``)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [parse_page(html.as_py() or "").best_path() for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([p for p, _ in votes], pa.string()), pa.array([n for _, n in votes], pa.int64())],
                names=["host", "path", "weight"],
            )

    return (
        pages.select("host", "html").mapInArrow(vote, "host string, path string, weight long")
        .groupBy("host", "path").agg(F.sum("weight").alias("weight"))
        .groupBy("host").agg(F.max(F.struct("weight", "path"))["path"].alias("path"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space is one space within and between blocks.  A null or empty
    page, and one without running text, gives an empty text.  Pages whose
    address is null or has no host vote together; other columns are ignored.
    """
    pages = pages.select("page_id", "url", split_url(F.col("url"))[0].alias("host"), "html")
    paths = stored(host_paths(pages), "host-paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column("html"), batch.column("path"), strict=True):
                page = parse_page(html.as_py() or "")
                texts.append(page.text(path.as_py()) or page.text(page.best_path()[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    joined = pages.join(paths, "host").select("page_id", "url", "html", "path")
    return joined.mapInArrow(read, joined.select("page_id", "url", F.lit("").alias("text")).schema)
