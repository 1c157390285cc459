"""URL filtering by rules and by the reputation of hosts.

A rule list decides where it applies.  Everywhere else the verdict follows from
how pages of the same host turned out.  Few hosts have enough pages to judge
alone, so their rates are shrunk: the suffix (``com``) informs its registered
domains, the domain informs its hosts, and each level is a beta-binomial prior
for the next.  How much a prior weighs is estimated from how far the groups of
that level really differ.  A host is blocked only when the upper posterior bound
of its share of good pages is low, so an unknown host is never blocked for lack
of evidence.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize

# Second-level labels that belong to the suffix under a country code.
_SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
DEVIATIONS = 1.645      # one-sided 95 % bound
LEAST_GOOD = 0.5


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


# Country sections of the crawl that are licensed, and sections that are not.
DEFAULT_RULES = (
    Rule("allow", "org"), Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """``(host, path)``; both empty for NULL and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            path)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]
                 ) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path),
                                           -len(r.host), r.verdict != "block"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith("." + rule.host)
                ) & path.startswith(rule.path)
        found = F.when(fits, F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The label below the public suffix, with the suffix."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.get(labels, F.size(labels) - 1)
                                              ) == 2) & F.get(
        labels, F.size(labels) - 2).isin(*_SHARED_LABELS)
    keep = F.least(F.size(labels), F.when(shared, 3).otherwise(2))
    return F.array_join(F.slice(labels, F.size(labels) - keep + 1, keep), ".")


def _prior_weight(groups: DataFrame, rate: Column) -> float:
    """How many pages a prior is worth, from the spread around its rate.

    Method of moments for a beta-binomial: the squared distance of the groups'
    shares from their prior beyond what binomial noise explains.
    """
    noise = rate * (1 - rate)
    n = F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(n * (F.col("good") / n - rate) ** 2).alias("spread"),
        F.sum(noise).alias("expected"), F.sum(noise * (n - 1)).alias("scale")
    ).first()
    if not row["scale"]:
        return 10.0
    between = (row["spread"] - row["expected"]) / row["scale"]
    return min(max(1.0 / between - 1.0, 1.0), 1000.0) if between > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages of every host.

    ``outcomes(host, good)`` has one row per judged page; NULLs are ignored.
    Returns ``host, pages, good_share, upper_bound``.
    """
    # Judging pages is the expensive part: do it once, not once per level.
    counts = materialize(
        outcomes.where("host IS NOT NULL AND good IS NOT NULL")
        .groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.col("good").cast("bigint"))
                             .alias("good")), "host-counts")
    hosts = (counts
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")))
    sums = F.sum("n").alias("n"), F.sum("good").alias("good")
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = ((total["good"] or 0) + 1.0) / ((total["n"] or 0) + 2.0)
    rate = F.lit(overall)
    weight = _prior_weight(suffixes, rate)
    suffix_rates = suffixes.select("suffix", (
        (F.col("good") + weight * rate) / (F.col("n") + weight)).alias("prior"))
    domains = domains.join(suffix_rates, "suffix")
    weight = _prior_weight(domains, F.col("prior"))
    domain_rates = domains.select("domain", (
        (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight))
        .alias("prior")).dropDuplicates(["domain"])
    hosts = hosts.join(domain_rates, "domain")
    weight = _prior_weight(hosts, F.col("prior"))
    size = F.col("n") + weight
    share = (F.col("good") + weight * F.col("prior")) / size
    bound = share + DEVIATIONS * F.sqrt(share * (1 - share) / (size + 1))
    return hosts.select("host", F.col("n").alias("pages"),
                        share.alias("good_share"),
                        F.least(bound, F.lit(1.0)).alias("upper_bound"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``(host, good)``: whether each page's visible text reads like prose.

    A page is good with at least twenty words, less than one symbol of
    ``#*$%&|`` for ten words and no word making up a fifth of the text.
    """
    visible = F.regexp_replace(
        F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1>",
                         " "), r"(?s)<[^>]*>|&\w+;", " ")
    judged = pages.select(split_url(F.col("url"))[0].alias("host"),
                          visible.alias("visible")).withColumn(
        "tokens", F.split(F.trim(F.regexp_replace("visible", r"\s+", " ")),
                          " "))
    symbols = F.length("visible") - F.length(F.translate("visible", "#*$%&|",
                                                         ""))
    words = F.size("tokens")
    good = ((words >= 20) & (symbols * 10 < words)
            & (F.size(F.array_distinct("tokens")) * 5 > words))
    return judged.select("host", F.coalesce(good, F.lit(False)).alias("good"))


def judge_urls(pages: DataFrame, outcomes: DataFrame,
               rules: tuple[Rule, ...] = DEFAULT_RULES,
               least_good: float = LEAST_GOOD) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``pages``.

    ``rule`` is the longest rule that fits, else NULL; without a rule the page
    is blocked when its host's upper bound is below ``least_good`` and allowed
    otherwise, also when nothing is known about the host.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", longest_rule(
        F.col("host"), F.col("path"), rules))
    poor = host_reputation(outcomes).where(
        F.col("upper_bound") < least_good).select("host",
                                                  F.lit("block").alias("poor"))
    return judged.join(poor, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "poor", F.lit("allow")).alias("verdict"))
