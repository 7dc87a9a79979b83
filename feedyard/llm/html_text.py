"""Main text of web pages by site style trees.

Pages of one host are laid over each other: elements with the same path of tags
and classes are one branch.  A branch that holds the same text and the same
layout on page after page is part of the site, one that differs from page to
page is content.  Entropy measures both, and branches of low importance are
removed from each page, beside those whose tag or class says what they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import kept
from feedyard.sources.catalog import read_table

#: Branches with less importance, from 0 to 1, are removed.
THRESHOLD = 0.3
#: Pages of a host that must have a branch before its entropy tells anything.
LEAST_PAGES = 3

#: Elements whose text is never shown.
UNSEEN = frozenset("title script style template noscript iframe object svg canvas audio video map datalist".split())
#: Elements, and whole names in a class, id or role, that mark what surrounds an article.
AROUND = frozenset("nav header footer aside form button select textarea dialog menu".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disclaimer footer header login menu nav navbar navigation newsletter notice notices popup promo "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: Those that also tell at the end of a longer name, such as site-footer, and what may follow them there.
HEAD_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header nav navbar "
    "navigation newsletter popup promo sidebar".split()
)
HOLDERS = frozenset("area bar block box container list panel section slot thread unit wrap wrapper".split())
#: A name with one of these tells of the page, or of the top of the article.
NOT_AROUND = frozenset("has hide no with without".split())
TOPPED = frozenset("article content entry page post section story".split())
#: Elements and names within which another article is none of the page's own.
FIRMLY_AROUND = frozenset("aside dialog footer menu nav".split())
FIRM_WORDS = frozenset("comment comments replies sidebar".split())
ARTICLE = frozenset(("article", "main"))
#: Elements whose names tell of the page or of a section, not of what surrounds an article.
NEVER_AROUND = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of their own sort.
CLOSES_SAME = {"li": "li", "p": "p", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
#: For the rest of a page in which a quote is never closed.
UNQUOTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.DOTALL)
TAG_START = re.compile(r"<[/!?]?[a-zA-Z]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element(NamedTuple):
    tag: str
    path: str
    #: Path of the nearest element that has a name or sets a part of the page apart.
    branch: str
    #: Whether that element is an article itself.
    article_itself: bool
    #: Whether it stands around the article (firmly: 2), and whether in one; the nearest says.
    around: int
    in_article: bool


class Block(NamedTuple):
    """Text between two block elements, its white space single."""

    text: str
    element: Element


def blocks(page: str) -> Iterator[Block]:
    """Blocks of the body of ``page`` in order; unclosed, stray and cut-off tags are taken as browsers do."""
    open_: list[Element] = [Element("", "", "", False, 0, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    owner = open_[0]
    at, last_end, pattern = 0, page.rfind(">"), TAG
    while True:
        tag, pattern = _next_tag(page, at, last_end, pattern)
        found = page[at : tag.start() if tag else _cut_tag(page, at, last_end)]
        if found:
            if not parts:
                owner = open_[-1]
            parts.append(found)
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            if text := _clean(parts):
                yield Block(text, owner)
            parts = []
        if tag[1]:
            if opened[name]:
                while (closed := open_.pop()).tag != name:
                    opened[closed.tag] -= 1
                opened[name] -= 1
        elif name in UNSEEN:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name not in VOID and name not in INLINE:
            for closed in _closed_by(open_, name):
                opened[closed.tag] -= 1
            open_.append(_element(name, tag[3], open_[-1]))
            opened[name] += 1
    if text := _clean(parts):
        yield Block(text, owner)


def _next_tag(page: str, at: int, last_end: int, pattern: re.Pattern) -> tuple[re.Match | None, re.Pattern]:
    """The next tag or comment from ``at`` on, and the pattern to look for later ones with.

    ``last_end`` is where the page's last tag can end.  No part of the page is
    searched through more than once for the end of a tag, however broken it is.
    """
    while (at := page.find("<", at)) >= 0 and (at < last_end or page.startswith("<!--", at)):
        if found := pattern.match(page, at):
            return found, pattern
        if pattern is TAG and TAG_START.match(page, at):
            pattern = UNQUOTED_TAG
        else:
            at += 1
    return None, pattern


def _cut_tag(page: str, at: int, last_end: int) -> int:
    """Where text ends if the page breaks off within a tag."""
    cut = TAG_START.search(page, max(at, last_end + 1))
    return cut.start() if cut else len(page)


def _closed_by(open_: list[Element], name: str) -> list[Element]:
    """Elements that a new one called ``name`` ends, taken off ``open_``."""
    closes = CLOSES_SAME.get(name, "").split()
    closed = [open_.pop()] if open_[-1].tag == "p" else []
    for depth in range(len(open_) - 1, 0, -1):
        if open_[depth].tag in closes:
            closed += open_[depth:]
            del open_[depth:]
            break
        if not closes or open_[depth].tag in ("ul", "ol", "dl", "table", "div", "section", "article"):
            break
    return closed


def _stands_around(name: str) -> str:
    """The word by which a class, id or role says that its element surrounds the article, or nothing."""
    if name in AROUND_WORDS:
        return name
    words = re.split(r"[-_]+", name)
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    head = words[-1]
    if head not in HEAD_WORDS or NOT_AROUND.intersection(words) or (head == "header" and TOPPED.intersection(words)):
        return ""
    return head


def _element(name: str, attributes: str, parent: Element) -> Element:
    words = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)).lower() if attributes else ""
    named = set(words.split())
    # Of the path so far, its hash is enough, so that deep pages take no longer.
    path = xxhash.xxh64_hexdigest(f"{parent.path}/{'.'.join([name, *sorted(named)])}".encode("utf-8", "surrogatepass"))
    article = name in ARTICLE or "main" in named
    listed = set(filter(None, map(_stands_around, named)))
    around = int((name in AROUND or (bool(listed) and name not in NEVER_AROUND)) and not (name == "header" and parent.in_article))
    if around and (name in FIRMLY_AROUND or listed & FIRM_WORDS):
        around = 2
    apart = article or around or bool(words)
    return Element(
        name,
        path,
        path if apart else parent.branch,
        article if apart else parent.article_itself,
        # A comment may be an article of its own, among the others.
        max(around, parent.around if parent.around == 2 or listed or not article else 0),
        article or parent.in_article,
    )


def _clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split()) if parts else ""


def _code(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _chosen(page: str | None) -> list[Block]:
    """Blocks of the article, or of the page if it marks none, without what surrounds it."""
    found = [block for block in blocks(page or "") if not block.element.around]
    return [block for block in found if block.element.in_article] or found


def page_branches(page: str | None) -> dict[str, int | list[dict[str, int]]]:
    """Code of a page's text, and for each branch with a part of it the codes of branch, text there and block paths."""
    chosen = _chosen(page)
    found: dict[str, list[Block]] = {}
    for block in chosen:
        found.setdefault(block.element.branch, []).append(block)
    branches = [
        {
            "branch": _code(branch),
            "content": _code("\n".join(block.text for block in there)),
            "layout": _code("\n".join(block.element.path for block in there)),
        }
        for branch, there in found.items()
    ]
    return {"text": _code("\n".join(block.text for block in chosen)), "branches": branches}


def main_text(page: str | None, removed: frozenset[int] = frozenset()) -> str:
    """Blocks of the article, or of the page if it marks none, without the ``removed`` branches.

    What stands in an article outside any named part of it always stays: on a
    host with many near copies of one article, it would look like the site's own.
    """
    chosen = _chosen(page)
    important = [
        block for block in chosen if block.element.article_itself or _code(block.element.branch) not in removed
    ]
    return "\n".join(block.text for block in important or chosen)


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): codes of the branches of each host in ``pages`` (host, html) that are its own, not content.

    Pages of a host with the same text count once, so that copies of an article
    don't make it look like a part of the site.
    A branch's content importance is the entropy of its text over the pages that
    have it, as a share of the largest possible; its layout's is the
    presentation importance.  A branch is as important as the higher of the two
    says, where layout counts half, as menus too vary in length.
    """

    @F.arrow_udf("struct<text:bigint,branches:array<struct<branch:bigint,content:bigint,layout:bigint>>>")
    def branches(texts: pa.Array) -> pa.Array:
        codes = pa.list_(pa.struct([(name, pa.int64()) for name in ("branch", "content", "layout")]))
        kind = pa.struct([("text", pa.int64()), ("branches", codes)])
        return pa.array((page_branches(text.as_py()) for text in texts), kind)

    coded = pages.select(F.xxhash64("host").alias("site"), branches("html").alias("_p"))
    # Copies may differ in layout; the least is the same at each run.
    distinct = coded.groupBy("site", "_p.text").agg(F.min("_p.branches").alias("_branches"))
    seen = distinct.select("site", F.explode("_branches").alias("_b"))
    parts = [F.struct(F.lit(part).alias("part"), F.col(f"_b.{part}").alias("code")) for part in ("content", "layout")]
    codes = seen.select("site", "_b.branch", F.explode(F.array(*parts)).alias("_p")).select("site", "branch", "_p.*")
    alike = codes.groupBy("site", "branch", "part", "code").agg(F.count("*").alias("n"))
    content = F.col("part") == "content"
    both = (
        alike.groupBy("site", "branch")
        .agg(
            F.sum(F.when(content, F.col("n"))).alias("pages"),
            F.sum(F.when(content, F.col("n") * F.ln("n"))).alias("content"),
            F.sum(F.when(~content, F.col("n") * F.ln("n"))).alias("layout"),
        )
        .where(F.col("pages") >= LEAST_PAGES)
        .withColumns({part: 1 - F.col(part) / (F.col("pages") * F.ln("pages")) for part in ("content", "layout")})
    )
    low = both.where(F.greatest(F.col("content"), F.col("layout") / 2) < THRESHOLD)
    return low.groupBy("site").agg(F.sort_array(F.collect_list("branch")).alias("branches"))


def with_main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text``; a null or empty page has an empty one.

    Pages whose address names no host are taken as one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    low = kept(unimportant_branches(pages.select(host.alias("host"), F.col(page).alias("html"))), "site_branches")
    rows = pages.select(F.struct("*").alias("_row"), F.xxhash64(host).alias("site"))

    @F.arrow_udf("string")
    def extract(texts: pa.Array, removed: pa.Array) -> pa.Array:
        pairs = zip(texts, removed)
        return pa.array((main_text(t.as_py(), frozenset(r.as_py() or ())) for t, r in pairs), pa.string())

    found = rows.join(low, "site", "left").select("_row", extract(F.col(f"_row.`{page}`"), "branches").alias("_text"))
    others = [F.col(f"_row.`{name}`") for name in pages.columns if name != text]
    return found.select(*others, F.col("_text").alias(text))


def corpus_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
