"""Block and allow decisions for web pages, shared by URLs that lead to the same page.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits a URL decides. Redirects and canonical links tie URLs
into classes of aliases: a block by rule holds for all aliases of the blocked
URL that no rule names. A URL's own rule always comes first, so an explicit
allow is never overruled by a blocked alias.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.llm.components import connected_components


class Rule(NamedTuple):
    """A policy line: ``verdict`` is ``block`` or ``allow``; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, else null. ``rules`` is a policy file's lines."""
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(none, *fits))


def _resolved(path: Column) -> Column:
    """A path without ``.`` and ``..`` steps; an empty one is the site's root."""
    parts = F.split(F.regexp_replace(path, r"/\.{1,2}\z", "$0/"), "/")

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    whole = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return F.when(path.rlike(r"/\.{1,2}(?:/|\z)"), whole).when(path == "", "/").otherwise(path)


def page_key(url: Column) -> Column:
    """What identifies a page among URLs: host, resolved path and query, without scheme and fragment; null without host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), _resolved(path_of(url)), query))


# Tags that name another address of the page they stand in.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def absolute(target: Column, url: Column) -> Column:
    """``target`` as seen from the page at ``url``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(folder, F.when(folder.endswith("/"), "").otherwise("/"), target))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical-link edges (``a``, ``b``) between page keys, read from the pages' own markup."""
    targets = F.concat(
        F.regexp_extract_all(F.col(html), F.lit(_CANONICAL), F.lit(1)),
        F.regexp_extract_all(F.col(html), F.lit(_REFRESH), F.lit(1)),
    )
    marked = pages.filter(F.col(html).rlike(r"(?i)canonical|refresh"))
    found = marked.select(F.col(url).alias("from"), F.explode(targets).alias("to"))
    found = found.withColumn("to", F.regexp_replace("to", "&(?:amp|#38|#x26);", "&"))
    return found.select(page_key(F.col("from")).alias("a"), page_key(absolute(F.col("to"), F.col("from"))).alias("b"))


def _blocked_aliases(aliases: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Page keys (``node``) of every alias class with a page that a rule blocks."""
    members = aliases.union(aliases.select("component", "component")).distinct()
    address = F.concat(F.lit("://"), F.col("node"))
    own = matching_rule(host_of(address), path_of(address), rules)["verdict"]
    blocked = members.filter(own == "block").select("component").distinct()
    return members.join(blocked, "component", "left_semi").select("node")


def judge_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Judge every page's URL.

    ``links`` may hold further edges between URLs (``a``, ``b``), such as a
    crawler's redirect log. Returns one row for each input row: ``page_id``,
    ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``. URLs that
    are null or have no ``://`` have an empty host, fit no rule, have no aliases and
    are allowed. Repeated rows are judged alike.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(
        F.col(id_column).alias("page_id"),
        host.alias("host"),
        path.alias("path"),
        page_key(F.col(url)).alias("key"),
        matching_rule(host, path, rules).alias("own"),
    )
    edges = page_links(pages, url, html)
    if links is not None:
        edges = edges.union(links.select(page_key(F.col("a")), page_key(F.col("b"))))
    blocked = _blocked_aliases(connected_components(edges), rules)
    return judged.join(blocked, judged["key"] == blocked["node"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("node").isNotNull(), F.lit("block")), F.lit("allow")).alias("verdict"),
    )
