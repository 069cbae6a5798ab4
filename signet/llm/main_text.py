"""Extract the main text of web pages by removing what their site repeats.

Pages are parsed into elements. The text and tags of each element's subtree are
hashed, and Spark counts, per host, on how many different pages each hash
occurs. Subtrees that recur there are the site's template and are deleted.
Elements that say what they are (menus, footers, forms, adverts, comments) go
as well, since a host with few pages shows no repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import sent_if_small, text_slices
from signet.session import materialize

#: A subtree is a template on a host if it recurs on so many different pages, however many the host has.
LEAST_PAGES = 3
#: Running text may repeat a sentence on many pages, so these elements are only
#: templates where they stand by themselves, directly in the page's body.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li td th dt dd blockquote pre caption figcaption".split())
#: Templates of all hosts are sent to every task up to this number, else joined to the pages' subtrees.
SENT_TEMPLATES = 200_000

RAW = frozenset("script style textarea title noscript iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
DROPPED = frozenset(
    "head nav footer aside form menu button select datalist dialog svg math canvas object audio video "
    "template".split()
) | RAW
#: Any other tag, or text, ends a head that has no closing tag.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: What an opening tag closes if it is open: tag -> (closed tags, tags that stop the search).
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VALUES = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
_UNSEEN = re.compile(r"""(?:^|\s)(?:aria-hidden\s*=\s*["']?true|style\s*=\s*(?:"[^"]*|'[^']*)display\s*:\s*none)""", re.I)
#: Whole names of elements beside the text. Parts of names say little: "has-sidebar" is
#: a page's wrapper, and "side-by-side" a layout.
APART = frozenset(
    "ad ads advert adverts advertisement advertisements advertising ad-banner ad-container ad-slot sponsor "
    "sponsored promo promotion banner cookie cookies cookie-banner cookie-consent cookie-notice consent gdpr "
    "notice notices alert popup modal overlay newsletter newsletter-signup subscribe signup login sidebar side-bar "
    "sidebar-left sidebar-right left-sidebar right-sidebar widget-area side complementary menu main-menu nav-menu "
    "nav navbar main-nav site-nav navigation main-navigation site-navigation post-navigation breadcrumb breadcrumbs "
    "pagination pager footer site-footer page-footer contentinfo comment comments comment-list comment-form "
    "comments-area comments-section reply replies disqus disqus_thread share sharing share-buttons social "
    "social-links social-share social-media related related-posts related-articles recommended widget toolbar "
    "search search-form".split()
)
TOP = frozenset("header masthead topbar top-bar site-header".split())
#: The id of these is the anchor of a title, such as "related" or "search" in a manual.
ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6".split())


@dataclass
class Page:
    """A page as text items (``None`` ends a block) and elements over ranges of them."""

    items: list[str | None] = field(default_factory=list)
    #: Per element: tag, first item, end, whether it can be a template (and only as a
    #: list of links: 2), whether its tag or names drop it.
    elements: list[list] = field(default_factory=list)


def is_hidden(attributes: str) -> bool:
    """Whether a tag's attributes hide its element; words inside values don't."""
    return bool(_HIDDEN.search(_VALUES.sub('""', attributes)) or _UNSEEN.search(attributes))


def parse(html: str) -> Page:
    """Elements and texts of a page; closing tags may be missing."""
    page, stack, named, at = Page(), [], [], 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            element[2] = len(page.items)
            if element[0] in BLOCKS:
                page.items.append(None)
        del stack[depth:]

    def open_place(tags: set[str], stops: set[str]) -> int | None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                return depth
            if stack[depth][0] in stops:
                return None
        return None

    def add_text(text: str) -> None:
        if stack and stack[-1][0] == "head" and not text.isspace():
            close(len(stack) - 1)
        page.items.append(unescape(text))

    while found := _TOKEN.search(html, at):
        if found.start() > at:
            add_text(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = open_place({tag}, set())
            if depth is not None:
                close(depth)
            elif tag in BLOCKS:
                page.items.append(None)
            continue
        if stack and stack[-1][0] == "head" and tag not in HEAD_CONTENT:
            close(len(stack) - 1)
        if tag in BLOCKS:
            depth = open_place({"p"}, {"table", "td", "th", "button"})
            if depth is not None:
                close(depth)
            if tag in CLOSES and (depth := open_place(*CLOSES[tag])) is not None:
                close(depth)
            page.items.append(None)
        if tag in VOID:
            page.items.append(" " if tag == "br" else "")
            continue
        names = {name for kind, *values in _NAMES.findall(found[3]) if tag not in ANCHORED or kind.lower() != "id"
                 for name in "".join(values).lower().split()}
        inside = any(e[0] in ("article", "main") for e in stack)
        apart = tag in DROPPED or is_hidden(found[3]) or (not inside and tag == "header")
        by_name = not apart and not (names.isdisjoint(APART) and (inside or names.isdisjoint(TOP)))
        if tag in ("html", "body", "main") or (tag == "article" and not inside):
            apart = by_name = False
        alone = all(e[0] in ("html", "body") for e in stack)
        removable = tag in BLOCKS and tag not in ("html", "body", "main", "article") and (
            alone or tag not in PROSE)
        element = [tag, len(page.items), None, 2 if removable and inside else int(removable), apart]
        page.elements.append(element)
        if by_name:
            named.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(html, at)
            at, element[2] = end.end(), len(page.items)
            continue
        stack.append(element)
    if at < len(html):
        add_text(html[at:])
    close(0)
    if named:
        drop_named(page, named)
    return page


def drop_named(page: Page, named: list[list]) -> None:
    """Drop elements for their names, unless they hold the page's text.

    That is its main element, its longest article or over half of what its other
    elements leave. Shorter articles don't count: comments and teasers are some.
    """
    length = [len((x or "").strip()) for x in page.items]
    for _, first, end, _, apart in page.elements:
        if apart:
            length[first:end] = [0] * (end - first)
    before = [0, *accumulate(length)]
    size = lambda element: before[element[2]] - before[element[1]]
    held = [e for e in page.elements if e[0] == "main" and size(e)]
    held += sorted((e for e in page.elements if e[0] == "article" and size(e)), key=size)[-1:]
    for element in named:
        element[4] = 2 * size(element) <= before[-1] and not any(
            e is not element and element[1] <= e[1] and e[2] <= element[2] for e in held)


def subtree_hashes(page: Page, host: str) -> Iterator[tuple[int, list]]:
    """A hash of the host and each removable element's tag and text, with the element.

    Inside an article, short passages may well recur on a site, so only lists
    of links count there.
    """
    size = [len((x or "").strip()) for x in page.items]
    linked = [0] * (len(size) + 1)
    for tag, first, end, *_ in page.elements:
        if tag == "a":
            linked[first] += 1
            linked[end] -= 1
    every = [0, *accumulate(size)]
    links = [0, *accumulate(n if depth else 0 for n, depth in zip(size, accumulate(linked)))]
    for element in page.elements:
        tag, first, end, removable, _ = element
        if not removable or (removable == 2 and 2 * (links[end] - links[first]) <= every[end] - every[first]):
            continue
        text = " ".join("\n".join("\0" if x is None else x for x in page.items[first:end]).split())
        if text.replace("\0", "").strip():
            digest = blake2b(f"{host} {tag} {text}".encode("utf-8", "replace"), digest_size=8).digest()
            yield int.from_bytes(digest, "little", signed=True), element


def main_text(page: Page, host: str = "", templates: frozenset[int] | set[int] = frozenset()) -> str:
    """Blocks of the page's articles, or of all of it where it has none.

    Articles that hold less than half of the main element's text are teasers
    beside it, and the whole main element counts.
    """
    keep = [True] * len(page.items)
    gone = [e for e in page.elements if e[4]]
    if templates:
        gone += [e for h, e in subtree_hashes(page, host) if h in templates]
    for _, first, end, *_ in gone:
        keep[first:end] = [False] * (end - first)
    size = [len((x or "").strip()) if k else 0 for x, k in zip(page.items, keep)]

    def held(kind: str) -> list[bool]:
        inside = [False] * len(keep)
        for tag, first, end, *_ in page.elements:
            if tag == kind:
                inside[first:end] = [True] * (end - first)
        return inside

    articles, main = held("article"), held("main")
    length = sum(n for n, a in zip(size, articles) if a)
    around = sum(n for n, m in zip(size, main) if m)
    chosen = articles if length and 2 * length >= around else main if around else None
    if chosen:
        keep = [a and b for a, b in zip(keep, chosen)]
    text = "".join("\0" if x is None else x.replace("\0", " ") if k else ""
                   for x, k in zip(page.items, keep))
    return "\n\n".join(block for part in text.split("\0") if (block := " ".join(part.split())))


def host_of(url: Column) -> Column:
    """The host of an address, in lower case; null addresses share an empty one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """``subtree``: hashes of the subtrees that recur on their host.

    Copies of one page count once, so an article that many pages repeat is no
    template.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, contents = [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = parse(html.as_py() or "")
                content = int.from_bytes(blake2b(
                    main_text(page).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                every = {h for h, _ in subtree_hashes(page, host)}
                found += every
                contents += [content] * len(every)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(contents, pa.int64())], ["subtree", "content"])

    seen = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        hashes, "subtree BIGINT, content BIGINT")
    return seen.distinct().groupBy("subtree").agg(F.count("*").alias("n")).where(
        f"n >= {LEAST_PAGES}").select("subtree")


def page_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``page_key, templates``: the templates that each page with any holds."""
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, found = [], []
            for key, html, host in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                every = {h for h, _ in subtree_hashes(parse(html.as_py() or ""), host)}
                found += every
                keys += [key] * len(every)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(found, pa.int64())], ["page_key", "subtree"])

    return pages.select("page_key", "html", "host").mapInArrow(subtrees, "page_key BIGINT, subtree BIGINT").join(
        sent_if_small(templates), "subtree").groupBy("page_key").agg(F.collect_set("subtree").alias("templates"))


def extract_main_text(pages: DataFrame, most_sent: int = SENT_TEMPLATES) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    Null and empty pages give an empty text. Repeated rows give equal texts.
    White space inside a block becomes one space; blocks follow in page order
    with an empty line between them. Other columns are ignored. Over
    ``most_sent`` templates are joined to the pages instead of sent to all tasks.
    """
    templates = materialize(site_templates(pages), "templates")
    few = templates.count() <= most_sent
    sent = frozenset(r[0] for r in templates.collect()) if few else frozenset()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            texts = [main_text(parse(html.as_py() or ""), host, sent if few else set(known.as_py() or ()))
                     for html, host, known in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html", host_of(F.col("url")).alias("host"))
    if few:
        rows = rows.withColumn("templates", F.lit(None).cast("array<bigint>"))
    else:
        rows = rows.withColumn("page_key", F.xxhash64("host", "html"))
        rows = rows.join(page_templates(rows, templates), "page_key", "left")
    return rows.select("page_id", "url", "html", "host", "templates").mapInArrow(
        extract, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")
