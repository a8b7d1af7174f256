"""Main text of web pages, with the pages of a host voting on where it is.

Pages of one host share a template. Each page scores its containers by how
much running text and how little link text they hold. The generalised path of
a container (tags and classes, without ids and digits) is what it votes for.
Spark adds up the votes by host, and each page is then read again at the path
that won. A page without such a container uses its own best one. As the part
with most text is often only the inner part of an article, the text around it
is read too, up to where the article ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, whole_text
from stockcast.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a line; all others end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
NEVER_TEXT = {"button", "datalist", "dialog", "head", "iframe", "label", "legend", "math", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
AROUND = {"aside", "footer", "header", "menu", "nav"}
#: A start tag that ends an open element of the named kinds, up to the next container of such elements.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in class, id or role that mark what is not the article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification",
    "notifications", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of them that hardly ever name a part of an article. Others may, as in page-header or related-work.
NEVER_ARTICLE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "gdpr", "navbar", "newsletter", "pagination", "popup", "replies", "respond", "sharing", "sponsored", "subscribe",
}
#: Class names that begin so say what stands beside an element, as in has-sidebar.
BESIDE = {"has", "no", "show", "with", "without"}
#: An element that holds so large a part of a page's running text is a frame around the page, whatever it is called.
FRAME = 0.8
#: The pages of a host are dealt to so many tasks, as one host may have a large part of all pages.
HOST_SHARES = 32
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Container:
    """An open container: its tag and path, the blocks below it, and its running and link text."""

    def __init__(self, tag: str, path: str, outer: Container | None, at: int):
        self.tag, self.path, self.outer, self.start, self.stop = tag, path, outer, at, None
        self.running = self.links = 0


class Page(HTMLParser):
    """The blocks of text of a page and its containers, without boilerplate elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Tag, name in paths, container, whether skipped, and for a doubtful element where it starts.
        self.open: list[tuple[str, str, Container | None, bool, tuple[int, ...] | None]] = []
        self.blocks: list[str] = []
        self.links: list[int] = []  # characters of link text in each block
        self.inners: list[Container] = []  # innermost container of each block
        self.headlines: list[int] = []
        self.unlikely: list[tuple[int, int, bool]] = []  # forms and the like: first block, the one after the last, whether a headline saves it
        self.words: list[str] = []
        self.linked = 0
        self.skipped = 0
        self.containers = [Container("", "", None, 0)]
        self.inner = self.containers[0]
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"<[A-Za-z/!?]", html[cut:]):
            html = html[:cut]  # a tag that the page breaks off in
        self.feed(html)
        self.close()
        self.end_block()
        while self.open:
            self.pop()
        self.containers[0].stop = len(self.blocks)
        self.drop_unlikely()
        for text, linked, container in zip(self.blocks, self.links, self.inners):
            weight = 1.0
            while container and weight > 0.2:  # half counts for the container around, a quarter for the next
                container.running += weight * (len(text) - linked)
                container.links += weight * linked
                container, weight = container.outer, weight / 2

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            if any(t == "h1" for t, *_ in self.open[-4:]):
                self.headlines.append(len(self.blocks))
            self.blocks.append(text)
            self.links.append(min(self.linked, len(text)))
            self.inners.append(self.inner)
        self.words, self.linked = [], 0

    def drop_unlikely(self) -> None:
        """Empty the blocks of elements that are hardly the article, unless they hold nearly all the running text or its headline."""
        running = [len(text) - linked for text, linked in zip(self.blocks, self.links)]
        most = FRAME * sum(running)
        for start, stop, saved in self.unlikely:
            if sum(running[start:stop]) < most and not (saved and any(start <= i < stop for i in self.headlines)):
                self.blocks[start:stop], self.links[start:stop] = [""] * (stop - start), [0] * (stop - start)
        self.headlines = [i for i in self.headlines if self.blocks[i]]

    def skips(self, tag: str, attrs: dict) -> bool:
        """Whether an element never belongs to the article."""
        if tag in NEVER_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if tag in AROUND:
            return tag != "header" or not self.in_article()
        if tag in ("html", "body", "main", "article") and not (tag == "article" and {"comment", "comments"} & self.names(attrs)):
            return False
        marks = self.names(attrs) & ASIDE_WORDS
        return bool(marks & NEVER_ARTICLE_WORDS) or (bool(marks) and tag in INLINE and not self.in_article())

    def in_article(self) -> bool:
        return any(t in ("article", "main") for t, *_ in self.open)

    def drop_links(self, inline: bool, block: int, container: int, word: int, linked: int) -> None:
        """Forget a doubtful element that ends here if it is mostly links and holds no headline."""
        if inline:
            if len(self.blocks) == block and 2 * (self.linked - linked) > len("".join(self.words[word:])):
                del self.words[word:]
                self.linked = linked
        elif 2 * sum(self.links[block:]) > sum(map(len, self.blocks[block:])) and not (self.headlines and self.headlines[-1] >= block):
            del self.blocks[block:], self.links[block:], self.inners[block:], self.containers[container:]

    @staticmethod
    def names(attrs: dict) -> set[str]:
        """The words in an element's names, but for names that tell what stands beside it."""
        words = ([w.lower() for w in NAME_PARTS.findall(name)] for k in ("class", "id", "role") for name in (attrs.get(k) or "").split())
        return {w for own in words if own and own[0] not in BESIDE for w in own}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            if any(t == "p" for t, *_ in self.open[-8:]):
                self.close_until({"p"}, CONTAINERS | {"li", "table", "blockquote"})
        if tag in CLOSES:
            self.close_until(*CLOSES[tag])
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        named = dict(attrs)
        skipped = self.skips(tag, named)
        self.skipped += skipped
        doubtful, marks = None, self.names(named) & ASIDE_WORDS
        if not self.skipped and tag not in ("html", "body", "article", "main") and (marks or tag == "form"):
            if tag == "form" or not self.in_article():
                doubtful = len(self.blocks), marks == {"header"} and named.get("class") != "header"  # as in page-header
            else:
                doubtful = len(self.blocks), len(self.containers), len(self.words), self.linked
        container = None
        name = ""
        if tag in CONTAINERS or tag == "html":
            classes = sorted({re.sub(r"\d+", "", c) for c in (named.get("class") or "").split()} - {""})
            name = ".".join([tag, *classes])
            if tag in CONTAINERS and not self.skipped:
                path = ">".join([n for _, n, *_ in self.open if n] + [name])
                container = self.inner = Container(tag, path, self.inner, len(self.blocks))
                self.containers.append(container)
        self.open.append((tag, name, container, skipped, doubtful))

    def close_until(self, tags: set[str], barriers: set[str]) -> None:
        """End the innermost open element of some tags, with all in it, unless a barrier lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.pop()
                return
            if self.open[i][0] in barriers:
                return

    def pop(self) -> None:
        tag, _, container, skipped, doubtful = self.open[-1]
        if container or (doubtful and tag not in INLINE):
            self.end_block()
        self.open.pop()
        self.skipped -= skipped
        if container:
            container.stop = len(self.blocks)
            self.inner = container.outer
        if doubtful and len(doubtful) == 2:
            self.unlikely.append((doubtful[0], len(self.blocks), doubtful[1]))
        elif doubtful:
            self.drop_links(tag in INLINE, *doubtful)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_until({tag}, set() if tag in CONTAINERS | AROUND | {"html", "form"} else CONTAINERS | AROUND)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.words.append(data)
            if any(t == "a" for t, *_ in self.open[-4:]):
                self.linked += len(data)

    def candidates(self) -> dict[str, float]:
        """Score by generalised path: running text, less as more of it is links. Articles count double."""
        scores: dict[str, float] = {}
        for c in self.containers[1:]:
            score = c.running * (1 - c.links / (c.running + c.links + 1)) * (2 if c.tag in ("article", "main") else 1)
            if score > 0:
                scores[c.path] = scores.get(c.path, 0) + score
        return scores

    def prose(self, start: int, stop: int, taken: set[int]) -> set[int]:
        """The blocks of a span that are not taken yet; if they are mostly links, only those of running text."""
        added = {i for i in range(start, stop) if i not in taken}
        if 2 * sum(self.links[i] for i in added) > sum(len(self.blocks[i]) for i in added):
            added = {i for i in added if 2 * self.links[i] <= len(self.blocks[i])}
        return added

    def whole_article(self, chosen: list[Container]) -> set[int]:
        """The blocks of containers with a common path and of what encloses them, up to where the article ends.

        That is the outermost article element, or else the main element, or
        else the last container within the body. A headline further up belongs
        to an article without one, with all between them.
        """
        tags, container = [], chosen[0]
        while container and container.tag not in ("", "body"):
            tags.append(container.tag)
            container = container.outer
        end = next((len(tags) - 1 - tags[::-1].index(t) for t in ("article", "main") if t in tags), len(tags) - 1)
        taken = {i for c in chosen for i in range(c.start, c.stop)}
        for _ in range(end):
            chosen = list(dict.fromkeys(c.outer for c in chosen))
            for c in chosen:
                taken |= self.prose(c.start, c.stop, taken)
        first = min((i for i in taken if self.blocks[i]), default=0)
        above = [i for i in self.headlines if i < first]
        if above and taken.isdisjoint(self.headlines):
            taken |= self.prose(above[-1], first, taken)
        return taken

    def text_at(self, path: str | None) -> str:
        """The article around the containers with a path, in page order; around the best own path if there are none."""
        chosen = [c for c in self.containers if c.path == path]
        if not any(any(self.blocks[c.start : c.stop]) for c in chosen):
            scores = self.candidates()
            best = max(scores, key=lambda p: (scores[p], p)) if scores else ""
            chosen = [c for c in self.containers if c.path == best]
        return "\n".join(self.blocks[i] for i in sorted(self.whole_article(chosen)) if self.blocks[i])


def host_of(url: str):
    """The host in lower case, without user, port and a leading www; null for a URL without one."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def host_paths(pages: DataFrame) -> DataFrame:
    """Per ``host``: the ``path`` with most votes. Each page has one vote, shared among its paths by score."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = []
            for host, html in zip(batch["host"], batch["html"]):
                scores = Page(html).candidates()
                total = sum(scores.values())
                votes += [(host, path, score / total) for path, score in scores.items()]
            yield pd.DataFrame(votes, columns=["host", "path", "votes"])

    votes = pages.where("host is not null").select("host", "html").mapInPandas(vote, "host string, path string, votes double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    return votes.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row: key, URL, ``text`` (blocks joined by line breaks, empty if none), ``n_chars`` and the ``path`` of its host.

    A null page counts as empty. Pages without a host use their own best
    container. Rows with null or repeated keys are extracted like any other.
    """
    ship_package(pages.sparkSession)
    own = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(url).alias("host"), whole_text(html).alias("html"))

    @F.pandas_udf("string")
    def read(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text_at(p) for h, p in zip(htmls, paths)], dtype="object")

    own = own.withColumn("share", F.pmod(F.xxhash64("key"), F.lit(HOST_SHARES)))
    paths = host_paths(own).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_SHARES - 1).cast("long"))))
    found = own.join(paths, ["host", "share"], "left").select("key", "url", "path", read("html", "path").alias("text"))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"), "path")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
