"""Filter urls by fixed rules and, where none fits, by the reputation of their host.

Reputation comes from pages with a known outcome.  A host's share of bad pages is shrunk towards
that of its registered domain, the domain's towards its public suffix's, and that towards the share
of all pages.  How strongly each level shrinks is estimated from how much the shares below it
differ.  A host is blocked when even the lower bound of its share of bad pages is above a limit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 0.5
DEVIATIONS = 1.645  # one-sided 95 % bound
#: Public suffixes of two labels; any other suffix is the last label alone.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "co.in", "co.kr", "co.za")


@dataclass(frozen=True)
class UrlRule:
    """``match`` is a host and the start of a path, such as ``example.com/en/``; subdomains are included."""

    match: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """The host's registered domain and public suffix."""
    long = F.substring_index(host, ".", -2).isin(*long_suffixes)
    return {
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
        "suffix": F.when(long, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
    }


def _shrunk(counts: DataFrame) -> DataFrame:
    """Replace ``prior`` by the posterior mean of ``bad`` among ``n``, and add ``weight``, its number of pages.

    The prior's strength follows from the variance between the groups beyond that of chance.
    """
    share, p = F.col("bad") / F.col("n"), F.col("prior")
    extra, room = F.col("n") * (share - p) ** 2 - p * (1 - p), (F.col("n") - 1) * p * (1 - p)
    # Sums of whole numbers are the same in any order of rows.
    exact = [F.sum(F.round(c * 1e6).cast("decimal(38,0)")) for c in (extra, room)]
    between, possible = counts.filter("n > 0").agg(*exact).first()
    alike = min(max(float(between or 0) / float(possible) if possible else 0.0, 1e-3), 0.999)
    strength = 1 / alike - 1
    return counts.withColumn("prior", (F.col("bad") + strength * p) / (F.col("n") + strength)).withColumn("weight", F.col("n") + F.lit(strength))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``host``, ``bad_share`` and its lower ``bound`` for every distinct host in ``hosts``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) of pages with a known outcome; null ones are ignored.
    Without outcomes every share is one half and no bound is above it.
    """
    known = outcomes.filter(F.col("bad").isin(0, 1)).groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    level = hosts.select("host").distinct().join(known, "host", "full").fillna(0, ["n", "bad"]).withColumns(_levels(F.col("host"), long_suffixes)).checkpoint()
    total = level.agg(F.sum("n"), F.sum("bad")).first()
    prior = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(level.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(prior))).select("suffix", "prior")
    domains = _shrunk(level.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix")).select("domain", "prior")
    shrunk = _shrunk(level.join(domains, "domain"))
    spread = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return shrunk.select("host", F.col("prior").alias("bad_share"), (F.col("prior") - DEVIATIONS * spread).alias("bound"))


def matched_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.match), r.match)):
        own, slash, rest = rule.match.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        text, verdict = F.when(fits, rule.match).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule], limit: float = LIMIT, key: str = "page_id", url: str = "url") -> DataFrame:
    """The key, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``bad_share``, one row per row.

    A rule's verdict goes before reputation.  A null url, or one without ``://``, has an empty host,
    which has a reputation like any other.
    """
    rows = pages.select(F.col(key).alias(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return rows.join(host_reputation(rows, outcomes), "host").select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share")
