"""Main text of web pages, from the containers that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.llm.words import bounded
from verdigris.storage import materialize

#: Comments and declarations, elements without readable text, and tags.  A button
#: or list of choices that isn't closed ends at the next block, and a quote in a
#: tag counts only after "=".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(button|select)\b[^>]*>(?:(?:(?!<\2\b).)*?</\2\s*>|.*?(?=</?(?:p|div|h[1-6]|li|[uo]l|article|section|main|body|table|td|form|footer|button|select)\b|\Z))"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
CONTAINERS = frozenset("html body main article section div header footer nav aside form ul ol dl table tbody thead tfoot tr td th figure blockquote details dialog menu center".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li pre dt dd figcaption caption summary address hr".split())
NOT_CONTENT = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark something other than the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner cookie cookies consent notice notices alert gdpr "
    "sidebar side rail widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer foot masthead topbar toolbar "
    "comment comments commentlist respond reply replies discussion disqus reactions share sharing social related recommended "
    "newsletter subscribe signup login popup modal overlay search contentinfo complementary".split()
)
#: Side words that are also topics, so a section of an article may have them as its id.
TOPICS = frozenset(
    "notice notices alert consent side rail menu navigation reply replies discussion reactions share sharing social related recommended "
    "promo sponsor banner foot comment login overlay search signup subscribe complementary".split()
)
#: Words for parts of a page, which a side word can be joined with, as in "related-posts".
PARTS = frozenset(
    "area articles bar block bottom box button buttons container count form icons inner item items left link links list main message outer "
    "panel post posts right section slot stories text thread title top unit wrap wrapper".split()
)
#: Parts of a class that tell of a side part elsewhere, as in "no-sidebar" or "with-comments".
ABOUT_OTHERS = frozenset("no not non without with has have hide".split())
VOTES = "host string, path string, score double"
#: Winning paths are broadcast up to this number of hosts; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


class Container:
    """An open element: its tag, its name in paths, and whether it stands beside the article."""

    __slots__ = ("tag", "name", "side")

    def __init__(self, tag: str, attributes: str, in_article: bool):
        self.tag = tag
        self.name, self.side = _name_and_side(tag, attributes, in_article)


@lru_cache(4096)
def _name_and_side(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    given: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        given.setdefault(m[1].lower(), (m[2] or m[3] or m[4] or "").lower())
    words = " ".join(given.get(x, "") for x in ("class", "id", "role"))
    if in_article:
        named = any(map(_is_beside, f"{given.get('class', '')} {given.get('role', '')}".split())) or _is_beside(given.get("id", ""), TOPICS)
    else:
        named = any(map(_is_side, words.split()))
    side = tag not in ("html", "body") and (
        tag in NOT_CONTENT
        or tag == "header" and not in_article
        or tag != "main" and named
        or given.get("hidden", "false") != "false"
        or given.get("aria-hidden") == "true"
        or "hidden" in given.get("class", "").split()
        or bool(UNSEEN.search(given.get("style", "")))
    )
    return ".".join([tag, *sorted({w for w in re.split(r"[^a-z]+", words) if w})]), side


def _is_side(word: str) -> bool:
    parts = set(re.split(r"[^a-z]+", word))
    return bool(SIDE_WORDS & parts) and not ABOUT_OTHERS & parts


def _is_beside(word: str, but: frozenset[str] = frozenset()) -> bool:
    """Whether a name inside an article is a side part's: all of it must say so."""
    parts = {part for part in re.split(r"[^a-z]+", word) if part}
    return bool(SIDE_WORDS & parts - but) and parts <= SIDE_WORDS | PARTS


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each under the path of its containers.

    A container is named by its tag and classes, with numbers left out.  Menus,
    headers outside the article, notices, adverts, forms and comments are passed
    over, but nothing that encloses the main element or the article.
    """
    path: list[Container] = []
    found: list[tuple[tuple[Container, ...], str, int]] = []
    parts: list[str] = []
    linked, in_link, end = 0, False, 0

    def block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((tuple(path), text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) * in_link

    for m in MARKUP.finditer(page):
        add(page[end : m.start()])
        end = m.end()
        closing, tag, attributes = m[3], (m[4] or "").lower(), m[5] or ""
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            block()
            in_link = False
        elif tag in CONTAINERS:
            block()
            in_link = False
            if not closing:
                opened = Container(tag, attributes, any(c.tag == "article" for c in path))
                if tag == "main" and not opened.side:
                    for outer in path:
                        outer.side = False
                path.append(opened)
            elif any(c.tag == tag for c in path):
                while path.pop().tag != tag:
                    pass
    add(page[end:])
    block()
    _free_article(found)
    return [Block(tuple(c.name for c in where), text, n) for where, text, n in found if not any(c.side for c in where)]


def _free_article(found: list[tuple[tuple[Container, ...], str, int]]) -> None:
    """Unmark what encloses the article.

    Comments and teasers can be article elements too.  So only the longest one
    counts, and only if it is longer than all text outside of side containers.
    """
    shown, sizes, around = 0, Counter(), {}
    for where, text, _ in found:
        sides = [k for k, c in enumerate(where) if c.side]
        if not sides:
            shown += len(text)
            continue
        for k in range(sides[-1] + 1, len(where)):
            if where[k].tag == "article":
                sizes[where[k]] += len(text)
                around[where[k]] = where[:k]
    longest = max(sizes, key=sizes.__getitem__, default=None)
    if longest and sizes[longest] > shown:
        for outer in around[longest]:
            outer.side = False


def container_scores(found: Iterable[Block]) -> dict[str, float]:
    """Score every container path of a page by the text that stands in it.

    A block gives its unlinked characters, less its linked ones, to its own
    container in full and to each one further out by a fifth less, so the
    innermost container that holds most of the article wins.  It shares its score
    with those around it that belong to the article as well: up to the article
    element, or else the main element, or else as far as no links are added.
    """
    scores: Counter[str] = Counter()
    links: Counter[str] = Counter()
    for x in found:
        worth = len(x.text) - 2 * x.linked
        for depth in range(len(x.path), 0, -1):
            path = "/".join(x.path[:depth])
            scores[path] += worth * 0.8 ** (len(x.path) - depth)
            links[path] += x.linked
    best = _best(scores)
    if best:
        names = best.split("/")
        outwards = ["/".join(names[:depth]) for depth in range(1, len(names) + 1)]
        tags = [name.split(".")[0] for name in names]
        whole = next((tags.index(t) for t in ("article", "main") if t in tags), None)
        if whole is None:
            whole = next(k for k, path in enumerate(outwards) if links[path] == links[best])
        for path in outwards[whole:]:
            scores[path] = scores[best]
    return scores


def _best(scores: dict[str, float]) -> str | None:
    return min(scores, key=lambda p: (-scores[p], p), default=None)


def main_text(page: str | None, path: str | None) -> str:
    """The blocks in the containers at ``path``, or in the page's own best container if it has none there."""
    found = list(blocks(page or ""))
    under = lambda p: [x.text for x in found if f"{'/'.join(x.path)}/".startswith(f"{p}/")]
    return "\n".join((path and under(path)) or under(_best(container_scores(found))) or [x.text for x in found if not x.path])


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The container path with the highest total score among each host's pages: (host, path).

    A page's scores are shares of its best one, so every page has one vote at
    most.  Pages without a host or without text don't vote.
    """

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            votes: Counter[tuple[str, str]] = Counter()
            for host, text in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                scores = container_scores(blocks(text))
                most = max(scores.values(), default=0)
                votes.update({(host, path): score / most for path, score in scores.items() if score > 0})
            yield pa.RecordBatch.from_pylist([{"host": h, "path": p, "score": s} for (h, p), s in votes.items()], pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64())]))

    rows = pages.select(_host(url).alias("host"), F.col(page).alias("html")).where("host is not null and html is not null")
    # Rounded, so that the order of summation doesn't decide between equal paths.
    totals = rows.mapInArrow(vote, VOTES).groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    return totals.groupBy("host").agg(F.min(F.struct(-F.col("score"), "path"))["path"].alias("path"))


def _host(url: str):
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page, and drop the column ``page``.

    Pages vote on the containers that hold their articles, and every page is
    read again at its host's winning path.  Pages of an unknown host, and those
    without that path, use their own best container.  Blocks are joined by line
    feeds; a null or empty page gives an empty text.  A column ``text`` is replaced.
    """
    paths = materialize(host_paths(pages, url, page), "host-paths").withColumnsRenamed({"host": "_host", "path": "_path"})
    paths = F.broadcast(paths) if paths.count() <= BROADCAST_HOSTS else paths
    rest = pages.drop(*({"text"} - {page})).withColumnRenamed(page, "_page")
    kept = [c for c in rest.columns if c != "_page"]
    joined = rest.join(paths, _host(url) == F.col("_host"), "left").select(*kept, "_page", "_path")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_page"):
            texts = [main_text(x, p) for x, p in zip(batch["_page"].to_pylist(), batch["_path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    return joined.mapInArrow(run, T.StructType([*rest.select(*kept).schema, T.StructField("text", T.StringType())]))
