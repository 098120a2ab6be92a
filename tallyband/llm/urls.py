"""Judging URLs by explicit rules and, where none fits, by their host's reputation. Built-in functions only.

A host's share of bad pages is estimated by empirical Bayes. Its prior is a beta distribution around the estimate for
its registered domain, whose prior lies around that for its suffix, and that around the share over all pages. How
tightly each level follows the one above is fitted to the labelled pages by the beta-binomial method of moments
(Kleinman, "Proportions with Extraneous Variance", 1973). So a host with few labels is judged by its neighbours.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tallyband.operators.joins import broadcast_if_small
from tallyband.workspace import materialize

LEVELS = ("suffix", "domain", "host")

# Common public suffixes of two labels. Every single last label is a suffix too.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.th",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.sg",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# The least and the most labelled pages that a prior is worth.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host and its subdomains, under the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[Rule] = (),
    max_bad_share: float = 0.5,
    credibility: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    ``outcomes`` holds the labelled pages as ``url`` and boolean ``bad``. The longest rule that fits decides; of two
    for the same host and path, ``block`` wins. Without one, a page is blocked if its host's share of bad pages
    exceeds ``max_bad_share`` with the given ``credibility``.

    Outcomes without a host or a label are left out; repeated ones count again. Without any, nothing but rules
    blocks. A page without a host is judged by the share over all pages. Every row gets a verdict, whatever its id,
    and other columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    rows = parsed.select(
        struct("*").alias("page"), *_host_hierarchy(col("host"), suffixes)
    )
    rows = _Reputation(outcomes, suffixes).posterior(rows, LEVELS)
    bound = _beta_lower_bound(col("share"), col("weight"), credibility)
    rule = _match_longest_rule(col("page.host"), col("page.path"), rules)
    return rows.select(
        "page.*",
        rule["name"].alias("rule"),
        coalesce(
            rule["verdict"], when(bound > max_bad_share, "block").otherwise("allow")
        ).alias("verdict"),
        col("share").alias("bad_share"),
        bound.alias("bad_share_bound"),
    )


def _match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    found = when(lit(False), lit(None).cast("struct<name:string,verdict:string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        found = found.when(fits, struct(name.alias("name"), verdict.alias("verdict")))
    return found


def _host_hierarchy(host: Column, suffixes: Sequence[str]) -> list[Column]:
    """A host's names at all levels. User, port and final dot are no part of them; an IP address is its own domain."""
    name = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_address = name.rlike(r"^(\[.*\]|[\d.]+)$")
    is_compound = substring_index(name, ".", -2).isin(*suffixes)
    last = {labels: substring_index(name, ".", -labels) for labels in (1, 2, 3)}
    return [
        when(is_address, "(address)")
        .when(is_compound, last[2])
        .otherwise(last[1])
        .alias("suffix"),
        when(is_address, name)
        .when(is_compound, last[3])
        .otherwise(last[2])
        .alias("domain"),
        name.alias("host"),
    ]


def _beta_lower_bound(share: Column, weight: Column, credibility: float) -> Column:
    """The lower quantile of a beta distribution in Wilson's approximation, which keeps its skew near 0 and 1."""
    z = NormalDist().inv_cdf(credibility)
    pull = z * z / weight
    return (share + pull / 2 - z * sqrt((share * (1 - share) + pull / 4) / weight)) / (
        1 + pull
    )


class _Reputation:
    """The labelled pages counted per suffix, domain and host, and the strength of each level's prior."""

    def __init__(self, outcomes: DataFrame, suffixes: Sequence[str]):
        labelled = outcomes.select(url_host(col("url")).alias("host"), "bad").filter(
            "host != '' AND bad IS NOT NULL"
        )
        by_host = labelled.select(
            *_host_hierarchy(col("host"), suffixes), "bad"
        ).groupBy(*LEVELS)
        hosts = by_host.agg(count("*").alias("pages"), count_if("bad").alias("bad"))
        self.counts = {"host": materialize(hosts, "hosts")}
        totals = [F.sum(name).alias(name) for name in ("pages", "bad")]
        for finer, level in pairwise(reversed(LEVELS)):
            self.counts[level] = materialize(
                self.counts[finer].groupBy(*_parent_levels(finer)).agg(*totals), level
            )
        pages, bad = self.counts["suffix"].agg(*totals).first()
        self.overall_weight = (pages or 0) + WEAKEST_PRIOR
        self.overall_share = ((bad or 0) + WEAKEST_PRIOR / 2) / self.overall_weight
        self.strength: dict[str, float] = {}
        for level in LEVELS:
            self.strength[level] = _estimate_prior_strength(
                self.posterior(self.counts[level], _parent_levels(level))
            )

    def posterior(self, rows: DataFrame, levels: Sequence[str]) -> DataFrame:
        """Add the mean ``share`` and the ``weight`` of the beta posterior at the last of ``levels``."""
        rows = rows.withColumns(
            {"share": lit(self.overall_share), "weight": lit(self.overall_weight)}
        )
        for level in levels:
            seen = self.counts[level].select(
                level, struct("pages", "bad").alias("seen")
            )
            weight = self.strength[level] + coalesce("seen.pages", lit(0))
            share = (
                self.strength[level] * col("share") + coalesce("seen.bad", lit(0))
            ) / weight
            rows = rows.join(broadcast_if_small(seen), level, "left")
            rows = rows.withColumns({"share": share, "weight": weight}).drop("seen")
        return rows


def _parent_levels(level: str) -> Sequence[str]:
    return LEVELS[: LEVELS.index(level)]


def _estimate_prior_strength(units: DataFrame) -> float:
    """How many pages a parent's ``share`` is worth, from how far its units scatter around it beyond chance."""
    pages, share = col("pages"), col("share")
    chance = pages * share * (1 - share)
    excess, room = units.agg(
        F.sum((col("bad") - pages * share) ** 2 - chance), F.sum(chance * (pages - 1))
    ).first()
    if not room:
        return WEAKEST_PRIOR
    return (
        min(max(room / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if excess > 0
        else STRONGEST_PRIOR
    )
