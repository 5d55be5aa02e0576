"""Url filters that follow redirects: what blocks one address blocks its aliases.

Rules name a host and the beginning of a path; they fit the host and its subdomains, and the
longest rule that fits a url decides.  Urls without a rule share the fate of their aliases:
addresses joined by redirects and canonical links, at any number of steps.  An explicit allow
of any alias takes precedence over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlens.llm.graph import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*['\"]?([^\"'\s>]+)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower-case ASCII."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path in one string) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def address(url: Column) -> Column:
    """The name under which equivalent spellings of a url are known.

    Servers redirect between these as a matter of course: scheme, a leading ``www.`` or
    ``m.``, a trailing slash or ``.html``, and the query and fragment that links add.
    """
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""),
                    F.regexp_replace(path(url), r"(/index)?(\.html?|/)$", ""))


def judged(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` maps a rule like ``net/`` to
    ``allow`` or ``block``.  A url that is null or lacks ``://`` has neither host nor path, fits
    no rule, has no aliases and gets ``default``, as do urls whose aliases have no rule either.
    """
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    seen = pages.select("page_id", host(url).alias("host"), path(url).alias("path"),
                        address(url).alias("address"))
    seen = seen.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    links = (pages.select("url", F.explode(F.array(F.regexp_extract(html, CANONICAL, 1),
                                                   F.regexp_extract(html, REFRESH, 1))).alias("to"))
             .where("to <> ''"))
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    to = (F.when(F.col("to").contains("://"), F.col("to"))
          .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to")))
          .when(F.col("to").startswith("/"), F.concat(root, F.col("to")))
          .otherwise(F.concat(F.regexp_extract(url, r"(?s)^(.*?://[^?#]*/)", 1), F.col("to"))))
    links = links.select(address(url).alias("a"), to.alias("to")).withColumn("b", address(F.col("to")))
    links = links.where("a <> '' and b <> ''")
    groups = components(links.select("a", "b"))
    known = seen.select("address", "rule").union(links.select(
        "b", fitting_rule(host(F.col("to")), path(F.col("to")), rules)))
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    votes = (known.where("rule is not null and address <> ''").groupBy("address")
             .agg(F.max(verdict == "allow").alias("allowed")))
    fate = (votes.join(groups, votes.address == groups.node, "left")
            .groupBy(F.coalesce("component", "address").alias("group"))
            .agg(F.max("allowed").alias("allowed")))
    aliases = (groups.select(F.col("node").alias("address"), F.col("component").alias("group"))
               .union(votes.join(groups, votes.address == groups.node, "left_anti")
                      .select("address", F.col("address").alias("group"))))
    shared = aliases.join(fate, "group").select("address", "allowed")
    own = verdict
    return (seen.join(shared, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(own, F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block"),
                               F.lit(default)).alias("verdict")))
