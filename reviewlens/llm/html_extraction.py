"""Main text of web pages by a vote over container paths among the pages of a host.

Each page names the smallest container that holds all of its running text, once
what surrounds the article is left out, as a path of tags and generalised
classes (``body/div.post-#``).  The path with most pages behind it wins its
host, and every page of the host is then extracted again from that path.  A short
page, whose notices may outweigh its article, so profits from its neighbours.
Text beside the winning path, in the same part of the page, belongs to the
article too (its title, lead or last section) unless it mostly consists of links.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

# A comment's start, or a tag whose attribute values may be quoted.
_TAG = re.compile(
    r"""<!--|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^<>]*>"""
)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s"'/]|$)""", re.I)

#: Elements whose content is not text of the page.
_RAW = frozenset("script style noscript template iframe textarea title svg math object select".split())
#: Elements that never have content.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end the block of text before them.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that can hold an article, and so stand in paths.
_CONTAINERS = frozenset("article body center div main section td".split())
#: Elements, roles and words in classes or ids that mark what surrounds an article.
_ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
_ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget widgets".split()
)
#: Words that say what a layout has beside its content: ``with-sidebar`` marks no sidebar.
_LAYOUT_WORDS = frozenset("has no with without".split())
#: An open element of the key is closed by a start tag of the values.
_IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Containers nested deeper than this count as part of the one around them.
_DEPTH = 1024
#: Longer class names are cut and told apart by a checksum.
_NAME = 80
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A container that its author marks as the article.
_MARKED = re.compile("(article|main)([.]|$)")


def _general(name: str) -> str:
    """A class name with its numbers left out, so that ``post-17`` and ``post-18`` are one."""
    name = re.sub(r"\d+", "#", name).replace("/", "|")
    return name if len(name) < _NAME else f"{name[:_NAME]}~{crc32(name.encode())}"


class _Element:
    __slots__ = ("tag", "path", "aside", "link")

    def __init__(self, tag: str, path: str, aside: bool, link: bool):
        self.tag, self.path, self.aside, self.link = tag, path, aside, link


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names, role, hidden = [], "", False
    if attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if name.lower() == "hidden":
                hidden = True
            elif name.lower() == "role":
                role = value
            else:
                names += value.split()
    if tag in ("main", "body", "html"):  # never a part of what surrounds the article, whatever their classes say
        aside = parent.aside and parent.tag in _ASIDE_TAGS or hidden
    elif tag == "article":  # comments and teasers can be articles as well
        aside = parent.aside or hidden
    else:
        aside = parent.aside or hidden or tag in _ASIDE_TAGS or role in _ASIDE_ROLES
        for name in () if aside else names:
            words = re.findall("[a-z]+", name)
            aside = aside or not _LAYOUT_WORDS.intersection(words) and not _ASIDE_WORDS.isdisjoint(words)
    path = parent.path
    if tag in _CONTAINERS and path.count("/") < _DEPTH:
        path += "/" + ".".join([tag, *sorted(map(_general, set(names)))])
    return _Element(tag, path, aside, parent.link or tag == "a" and parent.tag not in _HEADINGS)


def text_blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """``(path, text, link characters)`` of each block of running text, in page order.

    Character references are decoded and white space becomes single spaces;
    what surrounds the article by tag, role, class or id is left out.
    """
    stack, opened = [_Element("", "", False, False)], Counter()
    parts: list[str] = []
    links, at, path = 0, 0, ""

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            spaces = text.count(" ")
            yield path, text, links + spaces if links == len(text) - spaces else links
        parts.clear()
        links = 0

    def read(until: int) -> None:
        nonlocal links, path
        if until > at and not stack[-1].aside:
            piece = unescape(html[at:until])
            if not parts:
                path = stack[-1].path
            parts.append(piece)
            links += len("".join(piece.split())) if stack[-1].link else 0

    def close(tag: str) -> None:
        while len(stack) > 1:
            gone = stack.pop().tag
            opened[gone] -= 1
            if gone == tag:
                break

    while m := _TAG.search(html, at):
        read(m.start())
        at = m.end()
        if m[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in _BLOCKS:
            yield from block()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if m[1]:
            if opened[tag]:
                close(tag)
        elif tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID and not m[3].endswith("/"):
            if tag in _BLOCKS and opened["p"]:
                close("p")
            ends = _IMPLIED_ENDS.get(tag, ())
            if stack[-1].tag in ends:
                close(stack[-1].tag)
            stack.append(_opened(tag, m[3], stack[-1]))
            opened[tag] += 1
    read(len(html))
    yield from block()


def best_container(blocks: list[tuple[str, str, int]], share: float = 0.9) -> str | None:
    """The path of the smallest container with all text outside links, or of a marked article with ``share`` of it."""
    weights: Counter[str] = Counter()
    own: Counter[str] = Counter()
    for path, text, links in blocks:
        own[path] += len(text) - links
    total = own.total()
    for path, weight in own.items():
        while path:
            weights[path] += weight
            path = path.rpartition("/")[0]
    held = [p for p, w in weights.items() if w >= share * total and w > 0]
    for path in sorted(held, key=lambda p: (p.count("/"), p)):
        if _MARKED.match(path.rpartition("/")[2]):
            return path
    return max((p for p in held if weights[p] == total), key=lambda p: (p.count("/"), p), default=None)


def _part(path: str) -> str:
    """The part of the page around a path: its marked article, else its outermost container inside the body."""
    names = path.split("/")[1:]
    ends = [i for i, name in enumerate(names) if _MARKED.match(name)] or [i for i, name in enumerate(names) if name.split(".")[0] != "body"]
    return "/" + "/".join(names[: ends[0] + 1] if ends else names)


def extract(html: str | None, host_path: str | None = None) -> str:
    """The main text: blocks under ``host_path`` and those beside it that are text of their own.

    A page without that path is extracted from its own best container.
    """
    blocks = list(text_blocks(html or ""))

    def under(path: str, place: str) -> bool:
        return place == path or place.startswith(path + "/")

    if host_path is None or not any(under(host_path, at) for at, _, _ in blocks):
        host_path = best_container(blocks)
    if host_path is None:
        return "\n".join(text for _, text, _ in blocks)
    part = _part(host_path)
    return "\n".join(
        text for at, text, links in blocks if under(host_path, at) or under(part, at) and 2 * links < len(text)
    )


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.col(url), "^[^:/?#]*://([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    A null or empty page gives an empty text, and an empty table an empty one.
    Pages without a host have no neighbours and use their own container.  Each
    page has one vote; ties go to the path that comes first.  Repeated rows keep
    their own result rows.  Pages of any length are read whole; other columns
    are ignored, whatever their names.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [best_container(list(text_blocks(h or ""))) for h in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": pd.Series(paths, dtype=object)}).dropna()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(h, p) for h, p in zip(batch["html"], batch["path"], strict=True)]
            yield pd.DataFrame({"key": batch["key"], "url": batch["url"], "text": pd.Series(texts, dtype=object)})

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), _host(url).alias("host"), F.col(html).alias("html"))
    votes = rows.filter("host <> ''").select("host", "html").mapInPandas(vote, "host string, path string")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    ranked = counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), F.col("path"))).alias("path"))
    winners = stored(ranked, "host-paths")
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.join(winners, "host", "left").select("key", "url", "html", "path")
    out = out.mapInPandas(run, f"key {kind}, url string, text string")
    return out.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
