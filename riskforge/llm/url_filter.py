"""URL filtering by host and path rules, spread over redirects and canonical links.

Rules judge every URL that they fit.  A page that no rule fits takes the verdict
of its aliases: pages tied to it by redirects or canonical links, found as the
connected components of those links.  One allowed alias outweighs blocked ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.columns import lower_ascii
from riskforge.llm.components import connected_components


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: The product's standing rules.
RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]

_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_BASE = r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, its ``.`` and ``..`` segments followed."""
    parts = F.split(path, "/", -1)
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    walked = F.aggregate(parts, F.slice(parts, 1, 0), lambda done, x: F.when(x == "..", up(done)).when(x == ".", done).otherwise(
        F.concat(done, F.array(x))))
    return F.concat(F.array_join(walked, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolve(target: Column, base: Column) -> Column:
    """The URL that ``target`` means on a page at ``base``; absolute targets stay as they are.

    Null if the base has no host and the target is relative.
    """
    site = F.regexp_extract(base, r"(?s)^[^/?#]*://[^/?#]+", 0)
    path = F.regexp_extract(base, r"(?s)^[^/?#]*://[^/?#]+([^?#]*)", 1)
    own, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    beside = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(site == "", F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^/]*", 0), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"(?s)^[^#]*", 0), target))
            .when(target.startswith("?"), F.concat(site, path, target))
            .otherwise(F.concat(site, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(beside, own))), rest)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs ``source``, ``target`` of URLs: canonical links and refresh redirects in the pages' html.

    Relative targets are resolved against the page's URL, or its base element if
    it has one.  Targets may name pages that are not in the table.
    """
    likely = F.col("html").rlike(r"(?i)canonical|http-equiv\s*=\s*[\"']?refresh")
    targets = F.array(*[F.regexp_extract("html", p, 1) for p in (_LINK, _REFRESH)])
    base = F.regexp_extract("html", _BASE, 1)
    return (pages.where("url is not null").where(likely)
            .select(F.col("url").alias("source"), F.when(base == "", F.col("url")).otherwise(resolve(base, F.col("url"))).alias("base"),
                    F.explode(targets).alias("target")).where("target <> ''")
            .select("source", resolve(F.col("target"), F.col("base")).alias("target")).where(F.col("target").contains("://")))


def filter_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): adds host, path, rule and verdict.

    ``links`` (source, target) are redirects and canonical links between URLs.
    URLs are the same node if host, path and query agree.  Where no rule fits,
    an alias that a rule allows allows the page, else one that a rule blocks
    blocks it, else it is allowed.  Null and malformed URLs have an empty host
    and path, no aliases, and are allowed.  Nothing is dropped: repeated rows
    stay repeated.
    """
    node = lambda url: F.when(host_of(url) != "", F.xxhash64(host_of(url), F.regexp_extract(url, r"(?s)://[^/?#]*([^#]*)", 1)))
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))

    groups = connected_components(links.select(node(F.col("source")).alias("a"), node(F.col("target")).alias("b")))
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    votes = ends.select(node(F.col("url")).alias("node"),
                        match_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("vote"))
    # "allow" sorts before "block", so the smallest vote gives allowing the precedence.
    verdicts = (votes.where("vote is not null").groupBy("node").agg(F.min("vote").alias("vote"))
                .join(groups, "node").groupBy("component").agg(F.min("vote").alias("inherited")))
    aliases = groups.join(verdicts, "component").select("node", "inherited")

    return (judged.withColumn("node", F.coalesce(node(F.col("url")), F.xxhash64("page_id"))).join(aliases, "node", "left")
            .select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict")))
