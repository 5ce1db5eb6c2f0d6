"""Main text of web pages by consensus of their host.

Pages of a host mostly share a layout. Each page scores its containers by the text
they hold outside of links; the scores are votes for the containers' generalised
paths (tags with their classes, numbers left out) and Spark sums them per host.
The winning path says where a page's main text is; a page that hasn't got that
path uses its own best container.

An article's title, lead or sections may lie around the container with most text.
So the winner is widened to the outermost container that adds article text only:
text outside of links that isn't the same on all of the host's pages.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.llm.store import arrow_schema, slices, stored

# Elements whose content is never text of the page.
SILENT = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
# Elements that hold parts of a page, and those among them that never hold the article.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table", "ul", "ol", "blockquote", "figure"}
WHOLE = {"html", "body", "main", "article"}  # never furniture, whatever their names
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "tr", "hr", "address", "figcaption", "caption"}
# Words in classes and ids of containers that aren't part of the article.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav|navbar|navigation"
    r"|newsletter|popup|promo\w*|sidebar|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
# Words that an article may use as well, so that only words of page layout may stand beside them:
# social-share and related-posts, but not market-share or related-work.
_SHARED = "header|notice|related|share|sharing|social"
SHARED_NAMES = re.compile(
    rf"(?<!\S)(?:(?:site|page|main|top|bottom|left|right)[_-])?(?:{_SHARED})"
    rf"(?:[_-](?:{_SHARED}|articles?|bar|block|box|buttons?|container|content|icons?|inner|items?|links?|list|news|pages?|posts?|stories|tools|top|wrap|wrapper|\d+))*(?!\S)", re.I)
# Classes that tell a state of the page, such as has-sidebar or comments-open.
STATES = re.compile(r"(?<!\S)(?:(?:has|is|with|without|no|show|hide)[_-]\S+"
                    r"|\S+[_-](?:open|opened|closed|enabled|disabled|visible|hidden|active|inactive|on|off))(?!\S)", re.I)
# So much of what a wider container adds must be article text.
ARTICLE_SHARE = 0.8

# What follows a tag's name; a quoted value may hold any character.
_VALUE = r"""=\s*(?:"[^"]*"|'[^']*')"""
_ATTRIBUTES = rf"(?:{_VALUE}|[^>])*+"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b(?:{_VALUE}|[^>/]|/(?!>))*+/>|<({SILENT})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NUMBERS = re.compile(r"\d+")


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text outside of its furniture: path of the container,
    text with references decoded and white space collapsed, characters in links."""
    path: list[tuple[str, str]] = []
    hidden, link, linked, at, parts = 0, 0, 0, 0, []

    def flush():
        nonlocal linked, parts
        text = " ".join(html.unescape("".join(parts)).split())
        found = (tuple(step for _, step in path), text, linked) if text and not hidden else None
        linked, parts = 0, []
        return found

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * (link > 0)
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag in CONTAINERS or tag in FURNITURE:
            if found := flush():
                yield found
            if not closing:
                names = " ".join("".join(n) for n in _NAMES.findall(m[4]))
                named = STATES.sub("", names)
                hide = tag not in WHOLE and bool(FURNITURE_NAMES.search(named) or SHARED_NAMES.search(named))
                # An article's own header has its title.
                hide |= tag in FURNITURE and not (tag == "header" and any(t == "article" for t, _ in path))
                hidden += hide
                path.append((tag, ("-" if hide else "") + ".".join([tag, *_NUMBERS.sub("", names).lower().split()])))
            elif any(tag == t for t, _ in path):
                while True:
                    t, step = path.pop()
                    hidden -= step[0] == "-"
                    if t == tag:
                        break
        elif tag in BLOCKS:
            if found := flush():
                yield found
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
    parts.append(page[at:])
    if found := flush():
        yield found


def votes(page: str) -> dict[str, float]:
    """How much of the page's text each container holds: a block counts in full
    for its own container and half for the next one up; links count against it."""
    out: dict[str, float] = {}
    for path, text, linked in blocks(page):
        worth = len(text) - 2 * linked
        for depth, share in ((len(path), 1.0), (len(path) - 1, 0.5)):
            if depth > 0:
                key = ">".join(path[:depth])
                out[key] = out.get(key, 0) + share * worth
    total = sum(v for v in out.values() if v > 0)
    return {k: v / total for k, v in out.items() if v > 0}


def own_texts(page: str) -> dict[str, tuple[int, int, int]]:
    """Of each container's own blocks: characters, those in links, and a checksum."""
    out: dict[str, tuple[int, int, int]] = {}
    for path, text, linked in blocks(page):
        size, links, check = out.get(key := ">".join(path), (0, 0, 0))
        out[key] = size + len(text), links + linked, zlib.crc32(text.encode("utf-8", "replace"), check)
    return out


def widen(path: str, around: dict[int, tuple[int, int]]) -> str:
    """The outermost container around ``path`` that adds article text only, or an
    enclosing article. ``around`` has, by how many steps their paths share with
    ``path``, the characters of other containers and those that are article text."""
    steps = path.split(">")
    best, size, good = len(steps), 0, 0
    for depth in range(len(steps) - 1, 0, -1):
        more, fine = around.get(depth, (0, 0))
        size, good = size + more, good + fine
        if more and (re.match(r"article\b", steps[depth - 1]) or good >= ARTICLE_SHARE * size):
            best = depth
    return ">".join(steps[:best])


def best_container(page: str) -> str | None:
    """Where the page's main text is, as far as the page alone tells."""
    own = votes(page)
    if not own:
        return None
    path, around = max(own, key=own.get), {}
    steps = path.split(">")
    for other, (size, linked, _) in own_texts(page).items():
        depth = len(os.path.commonprefix([steps, other.split(">")]))
        more, fine = around.get(depth, (0, 0))
        around[depth] = more + size, fine + size * (2 * linked < size)
    return widen(path, around)


def extract(page: str, path: str | None) -> str:
    """Text of the blocks in containers with ``path``, or else in the page's own
    best container; blocks are parted by an empty line."""
    found = [(">".join(p) + ">", text) for p, text, _ in blocks(page)]
    inside = lambda root: [text for p, text in found if root is not None and p.startswith(root + ">")]
    return "\n\n".join(inside(path) or inside(best_container(page)) or [text for _, text in found])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, url, text (empty if there is none) and path (the host's
    winning one). Null pages are empty. Pages without a host vote together. An empty
    table gives no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    ballot = "host string, path string, vote double, size bigint, linked bigint, pages bigint, low bigint, high bigint"
    result = "page_id bigint, url string, text string, path string"

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            sums: dict[tuple[str, str], list] = {}
            for name, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                for path, share in votes(page).items():
                    sums.setdefault((name, path), [0.0, 0, 0, 0, None, None])[0] += share
                for path, (size, linked, check) in own_texts(page).items():
                    x = sums.setdefault((name, path), [0.0, 0, 0, 0, None, None])
                    x[1:] = (x[1] + size, x[2] + linked, x[3] + 1, check if x[4] is None else min(x[4], check),
                             check if x[5] is None else max(x[5], check))
            columns = zip(*(key + tuple(x) for key, x in sums.items())) if sums else [[]] * 8
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow_schema(ballot))], schema=arrow_schema(ballot))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            paths = [path and widen(path, {x["depth"]: (x["size"], x["good"]) for x in around or []})
                     for path, around in zip(batch["path"].to_pylist(), batch["around"].to_pylist())]
            texts = [extract(page, path) for page, path in zip(batch["html"].to_pylist(), paths)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(paths, pa.string())], schema=arrow_schema(result))

    summed = stored(rows.select("host", "html").mapInArrow(vote, ballot).groupBy("host", "path").agg(
        F.round(F.sum("vote"), 6).alias("vote"), F.sum("size").alias("size"), F.sum("linked").alias("linked"),
        (F.min("low") < F.max("high")).alias("varies"), (F.sum("pages") > 1).alias("again")), "html_extraction")
    winners = stored(summed.where("vote > 0").groupBy("host").agg(F.max_by("path", F.struct("vote", "path")).alias("path"),
                                                                      F.max_by("varies", F.struct("vote", "path")).alias("differ")), "html_extraction")
    hosts = winners.count()
    # How many steps from the outermost on each container shares with the winner.
    steps, other = F.split("path", ">"), F.split("other", ">")
    depth = F.size(F.filter(F.sequence(F.lit(1), F.size(steps)), lambda k: F.slice(steps, 1, k) == F.slice(other, 1, k)))
    # That a text is on all pages tells nothing if the winner's own text is, too.
    article = (F.col("linked") * 2 < F.col("size")) & (F.col("varies") | ~F.col("again") | ~F.coalesce("differ", F.lit(False)))
    around = (summed.where("size > 0").withColumnRenamed("path", "other").join(broadcast_within(winners, hosts), "host")
              .groupBy("host", "path", depth.alias("depth")).agg(F.sum("size").alias("size"), F.sum(F.when(article, F.col("size")).otherwise(0)).alias("good"))
              .groupBy("host", "path").agg(F.collect_list(F.struct("depth", "size", "good")).alias("around")))
    chosen = stored(around, "html_extraction")
    return rows.join(broadcast_within(chosen, hosts), "host", "left").select("page_id", "url", "html", "path", "around").mapInArrow(read, result)
