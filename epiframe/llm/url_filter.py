"""Allow or block web pages by rules for hosts and paths, and carry blocks over to aliases.

Pages that redirect to each other or name each other as canonical are one
page under several addresses.  Connected components over those links find
the aliases, and a block of one address holds for all that no rule allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in small letters; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts resolved."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == ".", done).when(part == "..", up).otherwise(F.concat(done, F.array(part)))

    return F.when(F.contains(path, F.lit("/.")), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")).otherwise(path)


def _address(url: Column) -> Column:
    """An address without fragment, its scheme and host in small letters and its path without dot parts."""
    site = F.translate(F.regexp_extract(url, r"(?s)^[^/?#]*://[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(url, r"(?s)^(?:[^/?#]*://[^/?#]*)?([^?#]*)", 1)
    return F.concat(site, _without_dots(path), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)`` from each page to the address that its canonical link or its refresh tag names."""
    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    target = F.array(
        F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    links = pages.where(F.col("url").isNotNull() & F.col("html").rlike(r"(?i)\b(canonical|refresh)\b")).select("url", F.explode(target).alias("to"))
    to = F.replace("to", F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("url", r"(?s)^(.*?:)//[^/?#]*", 0)
    page = F.regexp_extract("url", r"(?s)^[^?#]*", 0)
    folder = F.concat(site, F.regexp_extract(url_path(F.col("url")), r"(?s)^(.*/)?", 0))
    folder = F.when(F.endswith(folder, F.lit("/")), folder).otherwise(F.concat(folder, F.lit("/")))
    whole = (
        F.when(F.startswith(to, F.lit("//")), F.concat(F.regexp_extract("url", r"(?s)^(.*?:)//", 1), to))
        .when(F.startswith(to, F.lit("/")), F.concat(site, to))
        .when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.rlike(r"^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(F.startswith(to, F.lit("?")), F.concat(page, to))
        .otherwise(F.concat(folder, to))
    )
    return links.select(_address(F.col("url")).alias("src"), _address(whole).alias("dst")).where("dst IS NOT NULL")


def judged_pages(pages: DataFrame, rules: Sequence[Rule], folder: str, redirects: DataFrame | None = None) -> DataFrame:
    """A verdict for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` may add
    ``(src, dst)`` addresses seen while crawling.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict``: the rule's, else ``block`` if an alias of the page is
    blocked by a rule, else ``allow``.  A null address has empty parts and is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(_address(F.col("src")), _address(F.col("dst"))))
    aliases = stored(connected_components(links, folder), folder, "aliases")
    own = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    bad = aliases.where(own["verdict"] == "block").select("root").distinct()
    blocked = stored(aliases.join(bad, "root").select(F.col("node").alias("address")).distinct(), folder, "blocked")
    parts = pages.select("page_id", _address(F.col("url")).alias("address"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    alias = blocked.withColumn("alias_blocked", F.lit("block"))
    return ruled.join(alias, "address", "left").select(
        "page_id", "host", "path", "own.rule", F.coalesce("own.verdict", "alias_blocked", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by the standing rules and its aliases."""
    return judged_pages(read_table(spark, tables_dir, "pages"), RULES, run_folder(spark, "url-filter"))
