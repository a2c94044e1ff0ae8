"""URL filters from path-template trees.

Each host has a tree of path templates. Level by level, a path segment stays literal only
where it is a branch of its own: with enough labelled pages, and a share of good ones
that differs from its siblings' by more than chance. All other segments are variable, or
alike enough to merge, and become one wildcard. A template is then judged by its labelled
pages, smoothed towards its host, which in turn is smoothed towards all pages.

Fixed rules (``host/path-start`` with a verdict) come first; the longest that fits wins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwise.session import work_dir

DEPTH = 3
#: A literal branch has at least this many labelled pages; fewer weigh less than what is expected beforehand.
MIN_BRANCH_LABELS = 10
#: Standard errors by which a branch's share of good pages must differ from its siblings'.
MIN_DIFFERENCE = 2.58
#: Weight, in labelled pages, of what is expected of a template or host beforehand.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5

_REST = r"^(?s).*?://([^/?#]*)([^?#]*)"


def host_column(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _REST, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_column(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _REST, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path-start``) whose host or subdomain and path fit; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grow(tree: DataFrame, level: int, min_labels: int, min_difference: float) -> DataFrame:
    """Add one segment, literal or wildcard, to the template of every path that has it."""
    here = tree.withColumn("_segment", F.try_element_at("segments", F.lit(level + 1)))
    branches = here.where("_segment is not null").groupBy("host", "template", "_segment").agg(
        *[F.sum(c).alias(c) for c in ("good", "labelled")]
    )
    parents = branches.groupBy("host", "template").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("good", "labelled")]
    )
    others = F.col("all_labelled") - F.col("labelled")
    pooled = F.col("all_good") / F.col("all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
    difference = F.abs(F.col("good") / F.col("labelled") - (F.col("all_good") - F.col("good")) / others)
    literal = (
        branches.where(F.col("labelled") >= max(min_labels, 1)).join(parents, ["host", "template"])
        .where(others > 0)
        .where(difference > min_difference * error)
        .select("host", "template", "_segment", F.lit(True).alias("_literal"))
    )
    step = F.when(F.col("_segment").isNull(), F.lit("")).when(
        F.col("_literal"), F.concat(F.lit("/"), F.col("_segment"))
    ).otherwise("/*")
    grown = here.join(literal, ["host", "template", "_segment"], "left")
    return grown.withColumn("template", F.concat("template", step)).drop("_segment", "_literal").checkpoint()


def path_templates(
    urls: DataFrame,
    labelled: DataFrame,
    depth: int = DEPTH,
    min_labels: int = MIN_BRANCH_LABELS,
    min_difference: float = MIN_DIFFERENCE,
    prior_pages: float = PRIOR_PAGES,
) -> DataFrame:
    """(host, path, template, purity) for each distinct host and path of ``urls``.

    ``labelled`` has (url, good), good being 1 or 0, or a share between. Templates are
    ``depth`` segments deep; what lies deeper shares the template of its start.
    """
    work_dir(urls.sparkSession)
    split = lambda df: df.select(host_column(F.col("url")).alias("host"), path_column(F.col("url")).alias("path"), "*")
    seen = split(urls.select("url")).select("host", "path", F.lit(1).alias("pages"), F.lit(0.0).alias("good"), F.lit(0).alias("labelled"))
    known = split(labelled.where("good is not null").select("url", "good")).select(
        "host", "path", F.lit(0).alias("pages"), F.col("good").cast("double"), F.lit(1).alias("labelled")
    )
    tree = seen.unionByName(known).groupBy("host", "path").agg(
        *[F.sum(c).alias(c) for c in ("pages", "good", "labelled")]
    ).withColumns({
        "segments": F.filter(F.split("path", "/"), lambda s: s != ""),
        "template": F.lit(""),
    }).checkpoint()
    tree = reduce(lambda t, level: _grow(t, level, min_labels, min_difference), range(depth), tree)
    templates = tree.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    hosts = templates.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("labelled").alias("host_labelled"))
    overall = F.lit(labelled.agg(F.avg("good")).first()[0] or 1.0)
    expected = (F.col("host_good") + prior_pages * overall) / (F.col("host_labelled") + prior_pages)
    purity = (F.col("good") + prior_pages * expected) / (F.col("labelled") + prior_pages)
    judged = templates.join(hosts, "host").select("host", "template", purity.alias("purity"))
    return tree.where("pages > 0").select("host", "path", "template").join(judged, ["host", "template"])


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    min_purity: float = MIN_PURITY,
    **settings,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every row of ``pages``.

    ``rules`` are pairs (``host/path-start``, ``allow`` or ``block``). Where none fits, the
    verdict is ``allow`` if the template's purity reaches ``min_purity``. Null urls and urls
    without ``://`` have an empty host and path and are judged as one template. Repeated
    rows are each judged; an empty table gives no rows; other columns are ignored.
    """
    host, path = host_column(F.col("url")), path_column(F.col("url"))
    verdicts = F.create_map(*[F.lit(v) for rule in rules for v in rule]) if rules else None
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(
        path_templates(pages, labelled, **settings), ["host", "path"]
    )
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("purity") >= min_purity, "allow").otherwise("block")
    verdict = F.coalesce(verdicts[F.col("rule")], own) if rules else own
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def label_by_opening(pages: DataFrame, documents: DataFrame, labels: DataFrame, opening: int = 40) -> DataFrame:
    """(url, good) for pages whose title opens like labelled documents.

    The first ``opening`` characters are compared; a shorter title must equal the first words
    of a document.
    ``good`` is the share of those documents that are of good quality and not toxic.
    """
    start = lambda c: F.substring(F.trim(F.regexp_replace(F.substring(c, 1, 4 * opening), r"\s+", " ")), 1, opening)
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    words = F.split("opening", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda k: F.array_join(F.slice(words, F.lit(1), k), " "))
    known = (
        documents.select("doc_id", start("text").alias("opening"))
        .join(labels.select("doc_id", good.alias("good")), "doc_id")
        .select(F.explode(starts).alias("opening"), "good")
        .groupBy("opening").agg(F.avg("good").alias("good"))
    )
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(reference), F.lit(character))
    titled = pages.select("url", title.alias("title")).withColumn("opening", start("title"))
    return titled.join(known, "opening").select("url", "good")
