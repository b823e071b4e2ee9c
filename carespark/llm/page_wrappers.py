"""The main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over the elements of a host's
pages: elements in order, of which some are optional, some repeat, and some hold text.
It is inferred by aligning the pages one after another. Where they differ, the unmatched
elements become optional, and runs of like elements become repeated groups. The places
for text in the finished wrapper are judged once per host, and each page gives the texts
it has in the places of the article.

An element that is marked as the article is taken whole. On pages without one, text that
the host's pages share is part of their frame and left out. In a place that every page has
once, that is text on most pages: a category on some of them is content. In optional and
repeated places, where notices and menus come and go, a smaller share is enough.

Pages with equal outlines are counted together first, and a large host's outlines are
aligned in several groups before these meet, so no host is too large for a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import computed, table

GROUPS = 16  # first round of alignments per host
LONGEST_REPEAT = 4  # neighbouring elements that can repeat together
# Text is shared if it is on this part of a host's pages, and on three of them or on all.
SHARED = 0.25

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|textarea|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/][^>]*>
    |(?P<text>[^<]+|<)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements that run along in a line of text.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
EMPTY = set("area base col embed hr img input link meta param source track".split())
# Elements that end where another of the same set begins.
SIBLINGS = {n: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",), ("p",)) for n in group}
MAIN = {"article", "main"}
BESIDE = set("head nav footer aside form button select dialog menu label".split())
BESIDE_WORDS = re.compile(
    r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus
    |footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share
    |sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])""",
    re.VERBOSE | re.IGNORECASE,
)


def label(name: str, attributes: str) -> str:
    """The element's name and classes; ``!`` marks it as beside the article, ``*`` as the article."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    classes = [c for c in found.get("class", "").split() if c.isalpha()]
    mark = ""
    if name in BESIDE or name not in ("html", "body", *MAIN) and BESIDE_WORDS.search(" ".join(found.values())):
        mark = "!"
    elif name in MAIN or found.get("role") == "main":
        mark = "*"
    return ".".join([name, *classes]).replace("/", "") + mark


def walk(html: str) -> Iterator[tuple[str, str]]:
    """("+", label) and ("-", "") for elements that begin and end, ("#" or "#a", text) for text.

    The white space of a text is single spaces, its character references are decoded, and
    texts without anything else are left out. ``#a`` is a text that is all link.
    """
    stack: list[str] = []
    parts: list[str] = []
    links, plain = 0, False

    def text() -> list[tuple[str, str]]:
        nonlocal plain
        found = " ".join(unescape("".join(parts)).split())
        parts.clear()
        kind, plain = "#" if plain else "#a", False
        return [(kind, found)] if found else []

    for token in TOKEN.finditer(html):
        if (data := token["text"]) is not None:
            parts.append(data)
            plain = plain or not links and not data.isspace()
        elif name := token["name"]:
            name = name.lower()
            if name in INLINE:
                if name == "a":
                    links = 0 if token["close"] else 1
                elif name == "br":
                    parts.append(" ")
                continue
            yield from text()
            if token["close"]:
                if name in stack:
                    while stack.pop() != name:
                        yield "-", ""
                    yield "-", ""
            else:
                ends = SIBLINGS.get(name, ())
                if stack and (stack[-1] in ends or stack[-1] == "p"):
                    stack.pop()
                    yield "-", ""
                yield "+", label(name, token["attributes"])
                if name in EMPTY:
                    yield "-", ""
                else:
                    stack.append(name)
    yield from text()
    for _ in stack:
        yield "-", ""


# A node is [label, optional, nodes inside]; the label of a repeated group is "()".


def key(node: list) -> str:
    return node[0] if node[0] != "()" else f"({' '.join(map(key, node[2]))})"


def fold(nodes: list) -> list:
    """``nodes`` with neighbours that repeat as one repeated group."""
    out: list = []
    for node in nodes:
        out.append(node)
        size = 1
        while size <= LONGEST_REPEAT and size < len(out):
            last = list(map(key, out[-size:]))
            before = out[-size - 1]
            if before[0] == "()" and list(map(key, before[2])) == last:
                out[-size - 1 :] = [["()", before[1], align(before[2], out[-size:])]]
                size = 1
            elif list(map(key, out[-2 * size : -size])) == last:
                out[-2 * size :] = [["()", 0, align(out[-2 * size : -size], out[-size:])]]
                size = 1
            else:
                size += 1
    return out


def grouped(nodes: list, others: list) -> list:
    """``nodes`` with single occurrences of what repeats in ``others`` as groups too."""
    for group in others:
        if group[0] == "()":
            body = list(map(key, group[2]))
            out, i = [], 0
            while i < len(nodes):
                same = list(map(key, nodes[i : i + len(body)])) == body
                out.append(["()", 0, nodes[i : i + len(body)]] if same else nodes[i])
                i += len(body) if same else 1
            nodes = out
    return nodes


def align(one: list, two: list) -> list:
    """The wrapper of both: what only one of them has is optional."""
    if one == two:
        return one
    one, two = grouped(one, two), grouped(two, one)
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, list(map(key, one)), list(map(key, two)), False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] | y[1], align(x[2], y[2])] for x, y in zip(one[a:b], two[c:d])]
        else:
            out += [[x[0], 1, x[2]] for x in one[a:b] + two[c:d]]
    return fold(out)


def outline(html: str | None) -> str:
    """The wrapper of a single page, as JSON."""
    open_nodes: list[list] = [[]]
    labels: list[str] = []
    for kind, value in walk(html or ""):
        if kind == "+":
            labels.append(value)
            open_nodes.append([])
        elif kind == "-":
            inside = fold(open_nodes.pop())
            open_nodes[-1].append([labels.pop(), 0, inside])
        else:
            open_nodes[-1].append([kind, 0, []])
    return json.dumps(fold(open_nodes[0]), separators=(",", ":"))


def places(wrapper: list, path: str = "", loose: bool = False) -> Iterator[tuple[str, bool]]:
    """Paths of the wrapper's places for text, and whether each is optional or repeated."""
    for name, optional, inside in wrapper:
        free = loose or bool(optional) or name == "()"
        if name[0] == "#":
            yield f"{path}/{name}", free
        else:
            yield from places(inside, path if name == "()" else f"{path}/{name}", free)


@lru_cache(1 << 14)
def role(place: str) -> int:
    """2 for places of a marked article, 1 for those that serve where a page has none, else 0."""
    elements = place.split("/")[1:-1]
    article = next((i for i, e in enumerate(elements) if e[-1] == "*"), None)
    heading = [e for e in elements[:article] if e.split(".")[0] == "header"]  # of the page, not of the article
    if heading or any(e[-1] == "!" for e in elements):
        return 0
    return 2 if article is not None else int(place[-2:] != "#a")


def judged(wrapper: list) -> dict[str, tuple[int, bool]]:
    """The role of each place that has one, and whether the place is optional or repeated."""
    found: dict[str, tuple[int, bool]] = {}
    for place, loose in places(wrapper):
        if kind := role(place):
            found[place] = kind, loose or place in found
    return found


def texts(html: str | None) -> Iterator[tuple[str, str]]:
    """The place and the text of every text of the page."""
    path = [""]
    for kind, value in walk(html or ""):
        if kind == "+":
            path.append(f"{path[-1]}/{value}")
        elif kind == "-":
            path.pop()
        else:
            yield f"{path[-1]}/{kind}", value


def digest(place: str, text: str) -> int:
    data = f"{place} {text}".encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def article(html: str | None, roles: dict[str, tuple[int, bool]], shared: Collection[int], usual: Collection[int]) -> str:
    """The page's texts in the article's places, joined by empty lines.

    ``shared`` and ``usual`` are digests of texts on several and on most pages of the host.
    A page that has nothing else keeps them.
    """
    marked, others = [], []
    for place, text in texts(html):
        kind, loose = roles.get(place, (0, False))
        if kind == 2:
            marked.append(text)
        elif kind:
            others.append((place, text, loose))
    if not marked:
        own = [t for place, t, loose in others if digest(place, t) not in (shared if loose else usual)]
        marked = own or [t for _, t, _ in others]
    return "\n\n".join(marked)


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) for every host of ``pages`` (host, html)."""
    outlines = computed(pages, "html", lambda: lambda html: (outline(html),), "wrapper string").distinct()

    def aligned(rows: pd.DataFrame) -> pd.DataFrame:
        whole, *rest = map(json.loads, sorted(rows["wrapper"], key=lambda w: (len(w), w)))
        for other in rest:
            whole = align(whole, other)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(whole, separators=(",", ":"))]})

    group = F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)).alias("group")
    some = outlines.groupBy("host", group).applyInPandas(aligned, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(aligned, "host string, wrapper string")


def shared_texts(pages: DataFrame) -> DataFrame:
    """``host`` and digests of its ``shared`` and ``usual`` texts outside of marked articles.

    Only texts on a fixed part of the pages are kept, so their number follows the length
    of a host's pages and not their count.
    """

    def found(html: str | None) -> tuple[list[int]]:
        return (list({digest(place, text) for place, text in texts(html) if role(place) == 1}),)

    digests = computed(pages, "html", lambda: found, "digests array<long>")
    counts = digests.select("host", F.explode("digests").alias("digest")).groupBy("host", "digest").count().where("count > 1")
    both = counts.join(pages.groupBy("host").agg(F.count("*").alias("pages")), "host")
    return (
        both.where(f"count >= greatest(least(pages, 3), pages * {SHARED})")
        .groupBy("host")
        .agg(F.collect_list("digest").alias("shared"), F.expr("collect_list(if(count * 2 > pages, digest, NULL))").alias("usual"))
    )


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, the main ``text`` and its length for every page (page_id, url, html).

    Null and empty pages have an empty text. Pages without a usable url share a wrapper.
    Repeated rows give repeated results; other columns of ``pages`` are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    sources = hosted.select("host", "html")
    joined = hosted.join(wrappers(sources).join(shared_texts(sources), "host", "left"), "host", "left")

    def extractor():
        known: dict[str, dict[str, tuple[int, bool]]] = {}

        def text(page: dict) -> tuple[str, int]:
            if page["wrapper"] not in known:
                if len(known) >= 1000:
                    known.clear()
                known[page["wrapper"]] = judged(json.loads(page["wrapper"]))
            found = article(page["html"], known[page["wrapper"]], page["shared"] or (), page["usual"] or ())
            return found, len(found)

        return text

    both = joined.select("page_id", "url", F.struct("html", "wrapper", "shared", "usual").alias("page"))
    return computed(both, "page", extractor, "text string, n_chars long")


def run_extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract(table(spark, data_dir, "pages"))
