"""Main-text extraction by wrapper induction.

Pages of one host that keep their text in the same place share a layout. Every page is
aligned with one page of its layout by simple tree matching. Over all pages of the layout,
texts that stand in the same place on most of them are template; places whose text varies
are slots. The smallest element that holds nearly all varying text is where the layout
keeps its articles: its wrapper, which is then applied to every page.

What articles never consist of is left out wherever it stands: navigation, page headers
and footers, sidebars, notices, adverts, forms and reader comments. They are told by their
tag, or by a class, id or role that says nothing else (``cookie-notice``, not ``ad-free``).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from stackwise.llm.markup import Element, parse
from stackwise.llm.url_filter import host_column
from stackwise.session import new_output_dir, work_dir

#: Share of the varying text that the wrapper's element must hold; an article element needs half.
HELD_TEXT = 0.9
#: A text is template only if it stands beside this many different articles.
TEMPLATE_ARTICLES = 3

_NEVER = frozenset("head nav aside footer form button select dialog menu object canvas audio video".split())
_NEVER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent "
    "gdpr notice notices alert popup modal overlay sidebar menu nav navigation navbar breadcrumb breadcrumbs footer "
    "comment comments respond discussion disqus related share sharing social newsletter subscribe subscription login "
    "signup search widget toolbar pagination pager complementary contentinfo".split()
)
#: Words that may stand beside those in a name without changing what it says.
_BESIDE = frozenset(
    "area article articles bar block bottom box container content entry footer group header holder inner item items left "
    "links list main outer page panel post posts reader right section site slot thread top unit user wrap wrapper".split()
)
_HEADER_NAMES = frozenset("header masthead".split())
_ARTICLE = frozenset(["article", "main"])
_HOLDERS = frozenset("div section article main body html td center".split())
_WORD = re.compile("[a-z]+")
_CAMEL = re.compile("([a-z])([A-Z])")
_GAPS = re.compile(r"\s+")
_ARTICLE_PLACE = "/(article|main)(/|$)"
_BLOCKS = ArrayType(StructType().add("place", StringType()).add("text", StringType()))
_PAGE = StructType().add("layout", StringType()).add("blocks", _BLOCKS)


def _says(name: str, what: frozenset[str]) -> bool:
    words = set(_WORD.findall(_CAMEL.sub(r"\1 \2", name).lower()))
    return not words.isdisjoint(what) and words <= what | _BESIDE


def _left_out(element: Element, parent: Element, in_article: bool) -> bool:
    if element.tag in _NEVER:
        return True
    if element.tag in ("body", "html"):
        return False
    names = element.names.split()
    if any(_says(n, _NEVER_NAMES) for n in names):
        return True
    header = element.tag == "header" or any(_says(n, _HEADER_NAMES) for n in names)
    return header and not in_article and (parent.tag in ("", "html", "body") or all(c.tag != "h1" for c in element.children()))


def _blocks(element: Element, place: str = "", in_article: bool = False) -> Iterator[tuple[str, str]]:
    """(place, text) of an element's blocks in page order; a place is the path of labels down to the block."""
    words: list[str] = []
    for part in [*element.parts, None]:
        if isinstance(part, str):
            words.append(part)
            continue
        text = _GAPS.sub(" ", html.unescape("".join(words))).strip()
        words = []
        if text:
            yield place, text
        if part and not _left_out(part, element, in_article):
            label = part.tag if part.tag in _ARTICLE else part.label
            yield from _blocks(part, f"{place}/{label}", in_article or part.tag in _ARTICLE)


def _above(place: str) -> list[str]:
    """A place and all places around it, outermost first."""
    steps = place.split("/")
    return ["/".join(steps[: k + 1]) for k in range(1, len(steps))]


def read_page(page: str | None) -> dict:
    """The blocks of a page, and its layout: the innermost place that holds more than half of its text."""
    blocks = list(_blocks(parse(page or "")))
    sizes: dict[str, int] = {}
    for place, text in blocks:
        sizes[place] = sizes.get(place, 0) + len(text)
    held: dict[str, int] = {}
    for place, size in sizes.items():
        for p in _above(place):
            if p.rsplit("/", 1)[1].split(".")[0] in _HOLDERS:
                held[p] = held.get(p, 0) + size
    half = sum(sizes.values()) / 2
    layout = max((p for p, size in held.items() if size > half), key=len, default="")
    return {"layout": layout, "blocks": [{"place": p, "text": t} for p, t in blocks]}


def _tree(places: list[str]) -> dict:
    root: dict = {}
    for place in places:
        at = root
        for label in place.split("/")[1:]:
            at = at.setdefault(label, {})
    return root


def _match(a: dict, b: dict) -> tuple[int, tuple | None]:
    """The largest match of two trees that keeps the order of children, with its chain of matched labels.

    Like-labelled children are one node, so the best chain is a heaviest increasing run of positions.
    """
    position = {label: i for i, label in enumerate(a)}
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(a) + 1)

    def before(k: int) -> tuple[int, tuple | None]:
        found = best[0]
        while k:
            found = max(found, best[k], key=lambda x: x[0])
            k -= k & -k
        return found

    for label, below in b.items():
        if label in position:
            size, inner = _match(a[label], below)
            ahead, chain = before(position[label])
            found = (ahead + size + 1, (chain, label, inner))
            k = position[label] + 1
            while k <= len(a):
                best[k] = max(best[k], found, key=lambda x: x[0])
                k += k & -k
    return before(len(a))


def align(template: list[str], page: list[str]) -> list[str]:
    """The places of ``page`` that simple tree matching finds in ``template`` too."""
    matched, waiting = [], [("", _match(_tree(template), _tree(page))[1])]
    while waiting:
        path, chain = waiting.pop()
        while chain:
            chain, label, inner = chain
            matched.append(f"{path}/{label}")
            waiting.append((matched[-1], inner))
    return matched


def choose_wrapper(varying: dict[str, int]) -> str | None:
    """The innermost element that holds nearly all varying text, given the size of it at every place.

    It is widened to hold a varying headline, and to a whole article element. Null without varying text.
    """
    held: dict[str, int] = {}
    for place, size in varying.items():
        for p in _above(place) if size else ():
            held[p] = held.get(p, 0) + size
    total = sum(varying.values())
    tag = {p: p.rsplit("/", 1)[1].split(".")[0] for p in held}
    articles = [p for p, size in held.items() if tag[p] in _ARTICLE and 2 * size >= total]
    if articles:
        return min(articles, key=len)
    enough = [p for p, size in held.items() if tag[p] in _HOLDERS and size >= HELD_TEXT * total]
    if not enough:
        return None
    wrapper = max(enough, key=len)
    headlines = [p for p in held if tag[p] == "h1"]
    return max((p for p in _above(wrapper) if all(h.startswith(f"{p}/") for h in headlines)), key=len, default=wrapper)


@F.arrow_udf(_PAGE)
def _read_pages(htmls: pa.Array) -> pa.Array:
    return pa.array([read_page(h.as_py()) for h in htmls], to_arrow_type(_PAGE))


#: Declared non-deterministic so that a filter on its result does not read every page twice.
_read_pages = _read_pages.asNondeterministic()


@F.arrow_udf(ArrayType(StringType()))
def _align(templates: pa.Array, pages: pa.Array) -> pa.Array:
    return pa.array([align(t.as_py(), p.as_py()) for t, p in zip(templates, pages)], pa.list_(pa.string()))


@F.arrow_udf(StringType())
def _choose(slots: pa.Array) -> pa.Array:
    return pa.array([choose_wrapper({s["place"]: s["size"] for s in row.as_py()}) for row in slots], pa.string())


def _block_name(block: Column) -> Column:
    return F.xxhash64(block["place"], block["text"])


def induce_wrappers(read: DataFrame) -> DataFrame:
    """(host, layout, wrapper, template) of every layout that at least two different articles use.

    ``template`` names the texts outside article elements that stand in the same place beside more than
    half of the articles, and at least ``TEMPLATE_ARTICLES``. Pages with the same longest block count once: copies of one article are no template.
    """
    work_dir(read.sparkSession)
    keys = ["host", "layout"]
    longest = F.array_max(F.transform("blocks", lambda b: F.struct(F.length(b["text"]), F.xxhash64(b["text"]))))
    outlines = read.where(F.size("blocks") > 0).select(
        *keys, longest.alias("article"),
        F.array_distinct(F.transform("blocks", lambda b: F.struct(
            b["place"].alias("place"), _block_name(b).alias("name"), F.length(b["text"]).alias("size")
        ))).alias("outline"),
    )
    articles = outlines.groupBy(*keys, "article").agg(F.min("outline").alias("outline")).checkpoint()
    places = F.array_distinct(F.col("outline.place"))
    templates = articles.groupBy(*keys).agg(F.min_by(places, "article").alias("places"), F.count("*").alias("articles"))
    aligned = articles.join(templates.where("articles > 1"), keys).withColumn("matched", _align("places", places))
    texts = (
        aligned.select(*keys, "articles", F.explode(F.filter("outline", lambda b: F.array_contains("matched", b["place"]))).alias("b"))
        .groupBy(*keys, "articles", "b.place", "b.name", "b.size").agg(F.count("*").alias("n"))
        .withColumn("constant", (2 * F.col("n") > F.col("articles")) & (F.col("n") >= TEMPLATE_ARTICLES))
    )
    slots = texts.groupBy(*keys, "place").agg(
        F.sum(F.when(F.col("constant"), 0).otherwise(F.col("n") * F.col("size"))).alias("size"),
        F.collect_list(F.when(F.col("constant") & ~F.col("place").rlike(_ARTICLE_PLACE), F.col("name"))).alias("template"),
    )
    return slots.groupBy(*keys).agg(
        F.collect_list(F.struct("place", "size")).alias("slots"), F.flatten(F.collect_list("template")).alias("template")
    ).select(*keys, _choose("slots").alias("wrapper"), "template")


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, one line for each block of the text.

    Null and empty pages, and pages without any article text, have an empty text. A layout with one
    article only has no wrapper: its article elements are taken, or the whole body if there are none.
    Repeated rows are each extracted; other columns are ignored.
    """
    read = pages.select("page_id", "url", host_column(F.col("url")).alias("host"), _read_pages("html").alias("page")).select(
        "page_id", "url", "host", "page.layout", "page.blocks"
    )
    # Read back from files, whose size Spark knows: pages then need no shuffle while wrappers are few.
    written = new_output_dir(pages.sparkSession, "wrappers")
    induce_wrappers(read).write.parquet(written)
    wrappers = pages.sparkSession.read.parquet(written)
    wrapped = F.filter("blocks", lambda b: F.startswith(F.concat(b["place"], F.lit("/")), F.concat("wrapper", F.lit("/"))))
    articles = F.filter("blocks", lambda b: b["place"].rlike(_ARTICLE_PLACE))
    region = F.when(F.size(wrapped) > 0, wrapped).when(F.size(articles) > 0, articles).otherwise(F.col("blocks"))
    own = F.filter(region, lambda b: ~F.array_contains(F.coalesce("template", F.array().cast("array<bigint>")), _block_name(b)))
    return (
        read.join(wrappers, ["host", "layout"], "left")
        .select("page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
