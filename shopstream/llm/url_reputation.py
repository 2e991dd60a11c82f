"""Filtering web pages by fixed rules and by the reputation of their hosts.

A rule names a host, with all its subdomains, and the start of a path; of the rules that
fit a page the longest decides. Elsewhere the host decides. Its share of bad pages is
estimated from labelled ones by empirical Bayes: counts of a host are shrunk towards its
registered domain, those towards the public suffix, and those towards all pages. The
weight of each prior comes from how much the groups differ. A host is blocked when even the
lower bound of its posterior share is above a limit, so a host with few labels is judged by
its domain and an unknown one is let through.

Everything runs on built-in functions. Pages are counted per host before any shuffle, and
the last join carries one row per host, so that a host with very many pages can be split.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.storage import read, stored

MAX_BAD_SHARE = 0.5
DEVIATIONS = 1.64  # one-sided bound of about 95 percent
# Public suffixes of two parts under which names are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.get(F.split(url, "://", 2), F.lit(1)), r"^[^/?#]*", 0)
    return F.translate(F.coalesce(found, F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.get(F.split(url, "://", 2), F.lit(1)), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fitting = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def domain(host: Column) -> Column:
    """The registered domain: the public suffix and one name before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def suffix(domain: Column) -> Column:
    return F.when(F.instr(domain, ".") > 0, F.expr("substring(domain, instr(domain, '.') + 1)")).otherwise(domain)


def _prior_weights(counts: DataFrame, parents: Sequence[str]) -> dict[str, float]:
    """Pseudo-counts of a beta prior for the groups of each level, by the method of moments, from one pass.

    ``counts`` has ``level``, ``n``, ``bad`` and the ``mean`` of the parent. Groups that differ no
    more than chance would have them get the largest weight.
    """
    spread = F.col("mean") * (1 - F.col("mean"))
    rows = (
        counts.where("n > 0")
        .groupBy("level")
        .agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2)).alias("between"), F.avg(spread).alias("spread"))
        .collect()  # a row for each level
    )
    weights = dict.fromkeys(parents, 1000.0)
    for r in rows:
        room = r["spread"] * (r["n"] - r["squares"] / r["n"])
        share = (r["between"] - (r["k"] - 1) * r["spread"]) / room if room > 0 else 0
        weights[r["level"]] = min(1000.0, max(1.0, 1 / share - 1)) if share > 0 else 1000.0
    return weights


def reputations(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, bad_share, bad_share_bound) from ``outcomes`` (host, bad), bad being 0, 1 or null where unlabelled."""
    hosts = stored(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad")).withColumn("domain", domain(F.col("host"))).withColumn("suffix", suffix(F.col("domain")))
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    everywhere = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)

    def summed(*by: str) -> DataFrame:
        return hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    # For the weights, a group is compared with its parent's plain share.
    share = (F.col("up.bad") + everywhere) / (F.col("up.n") + 1)
    levels = [
        summed("suffix").select(F.lit("suffix").alias("level"), "n", "bad", F.lit(everywhere).alias("mean")),
        summed("domain", "suffix").alias("g").join(summed("suffix").alias("up"), "suffix").select(F.lit("domain").alias("level"), "g.n", "g.bad", share.alias("mean")),
        hosts.alias("g").join(summed("domain").alias("up"), "domain").select(F.lit("host").alias("level"), "g.n", "g.bad", share.alias("mean")),
    ]
    weights = _prior_weights(levels[0].union(levels[1]).union(levels[2]), ("suffix", "domain", "host"))

    def shrunk(level: str, prior: Column) -> Column:
        return (F.col("bad") + weights[level] * prior) / (F.col("n") + weights[level])

    by_suffix = summed("suffix").select("suffix", shrunk("suffix", F.lit(everywhere)).alias("suffix_share"))
    by_domain = summed("domain", "suffix").join(by_suffix, "suffix").select("domain", shrunk("domain", F.col("suffix_share")).alias("domain_share"))
    mean = shrunk("host", F.col("domain_share"))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + weights["host"] + 1))
    return hosts.join(by_domain, "domain").select("host", "n", "bad", mean.alias("bad_share")).withColumn("bad_share_bound", F.col("bad_share") - DEVIATIONS * deviation)


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share_bound) of every row of ``pages`` (page_id, url).

    ``outcomes`` (host, bad) holds a row for each page. ``rules`` become conditions of the query,
    so they should be hundreds, not millions. A url that is null or has no ``://`` has an empty host, which is
    judged like any other.
    """
    pages = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    blocked = reputations(outcomes).select("host", "bad_share_bound")
    verdict = F.when(F.col("bad_share_bound") > max_bad_share, "block").otherwise("allow")
    return (
        pages.join(blocked, "host", "left")
        .withColumn("fits", rule_of(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", verdict).alias("verdict"), "bad_share_bound")
    )


def pages_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url.

    The last number of a page's path is the document it shows. A page is bad if that
    document is labelled toxic or of low quality.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    shown = F.expr("try_cast(regexp_extract(path, '/([0-9]+)(?:[.]html)?/?$', 1) AS long)")
    outcomes = pages.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn("doc_id", shown).join(labels, "doc_id", "left").select("host", "bad")
    return judge(pages, outcomes)
