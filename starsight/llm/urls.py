"""Blocking web pages by rules on their address, and by what they redirect to."""

from __future__ import annotations

from collections.abc import Sequence
from html import unescape
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starsight.llm.components import connected_components
from starsight.llm.storage import read_table, stored

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def _rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """A number for an address; scheme, host's letter case and fragment make no difference."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.xxhash64(F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


@F.pandas_udf(StringType())
def _absolute(urls: pd.Series, links: pd.Series) -> pd.Series:
    """Where ``links``, as written in the pages at ``urls``, lead."""

    def target(url: str, link: str) -> str | None:
        try:
            return urljoin(url, unescape(link))
        except ValueError:  # brackets that hold no network address
            return None

    return pd.Series([target(*pair) for pair in zip(urls, links)], dtype=object)


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of every canonical link and refresh redirect in ``pages`` (``url``, ``html``).

    Targets are read as HTML, with character references, and made absolute; those that are no address are NULL.
    """
    href = F.explode(F.array_compact(F.array(*(F.nullif(F.regexp_extract("html", p, 1), F.lit("")) for p in (CANONICAL, REFRESH)))))
    found = pages.where(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|refresh")).select("url", href.alias("href"))
    return found.select("url", _absolute("url", "href").alias("target"))


def judged_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page of ``pages`` (``page_id``, ``url``, ``html``).

    A rule that fits the page's own address decides; of several the longest. Other pages
    take part in redirect equivalence: addresses joined by a canonical link, a refresh or a
    row of ``redirects`` (``url``, ``target``) are aliases, and a page is blocked if a rule
    blocks any alias, whether or not that is a page here. All else is allowed. An explicit
    allow stands even among blocked aliases.

    Returns ``(page_id, host, path, rule, verdict)``, row for row; a NULL address or one
    without ``://`` has an empty host and path, fits no rule and has no alias.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = stored(links.where(F.col("url").contains("://") & F.col("target").contains("://")), "redirects")
    url = F.col("url")
    own = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    own = own.withColumn("own", _rule_for(F.col("host"), F.col("path"), rules))
    aliases = connected_components(links.select(_address(url).alias("a"), _address(F.col("target")).alias("b")))
    ends = links.select("url").unionByName(links.select(F.col("target").alias("url")))
    ruled = ends.select(_address(url).alias("node"), _rule_for(host_of(url), path_of(url), rules)["verdict"].alias("verdict"))
    blocked = ruled.where("verdict = 'block'").join(aliases, "node").select("component").distinct()
    spread = aliases.join(blocked, "component").select("node").withColumn("by_alias", F.lit("block"))
    address = F.when(url.contains("://"), _address(url))
    return (
        own.withColumn("node", address)
        .join(spread, "node", "left")
        .select("page_id", "host", "path", "own.rule", F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every row of the ``pages`` table in ``folder``."""
    return judged_pages(read_table(spark, folder, "pages"))
