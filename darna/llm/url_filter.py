"""Allow or block addresses by rules, and carry the decisions over to their aliases.

Pages name other addresses of themselves: the target of a redirect, or a
canonical link.  Addresses linked in this way form groups.  An address that no rule fits is
blocked if a rule blocks any address of its group, unless a rule allows one.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darna.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*\bcontent\s*=\s*["'][^"'<>]*?url\s*=\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in ASCII lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def decide(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits, as a struct of rule and verdict; else null.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Of rules of the same length, one that allows comes first.  The
    rules are part of the plan: a list as people write it, not a table.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r[2] != "allow", r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for h, p, verdict in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (u, v) between each page's ``url`` and the addresses that its ``html`` redirects to or calls canonical."""
    url = F.col("url")
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)

    def target(pattern: str) -> Column:
        to = F.replace(F.regexp_extract("html", pattern, 1), F.lit("&amp;"), F.lit("&"))
        return (F.when(to == "", None).when(to.contains("://"), to).when(to.startswith("//"), F.concat(F.split_part(url, F.lit("//"), F.lit(1)), to))
                .when(to.startswith("/"), F.concat(origin, to))
                .otherwise(F.concat(origin, F.regexp_replace(path_of(url), r"[^/]*$", ""), to)))

    return pages.select(url.alias("u"), F.explode(F.array(target(CANONICAL), target(REFRESH))).alias("v")).where("u is not null and v is not null")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], links: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url, html); further ``links`` (u, v) may come from a crawl log.

    ``verdict`` is the rule's; without a rule it is ``block`` if the address
    has a blocked alias and no explicitly allowed one, else ``allow``.  Null
    and malformed addresses have an empty host and path and are allowed.
    Every row is judged, repeated ones alike; columns with the names of the
    new ones are replaced.
    """
    found = alias_links(pages)
    groups = connected_components(found if links is None else found.unionByName(links.select("u", "v")))
    node = F.col("node")
    verdict = decide(host_of(node), path_of(node), rules)["verdict"]
    # Only groups with a blocked and no allowed address matter for what follows.
    blocked = (groups.withColumn("v", verdict).groupBy("component")
               .agg(F.max(F.col("v") == "block").alias("block"), F.max(F.col("v") == "allow").alias("allow"))
               .where("block and not coalesce(allow, false)").select("component"))
    aliases = groups.join(blocked, "component").where(~F.coalesce(verdict == "block", F.lit(False))).select(node.alias("_alias"))
    judged = (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .withColumn("_rule", decide(F.col("host"), F.col("path"), rules)).join(aliases, F.col("url") == F.col("_alias"), "left"))
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(
        "_rule.verdict", F.when(F.col("_alias").isNotNull(), "block"), F.lit("allow"))}).drop("_rule", "_alias")
