"""URL filtering by explicit rules, falling back to host reputation. Uses only built-in Spark functions.

Reputation is a hierarchical empirical Bayes estimate of a host's bad-page rate. Each host has a beta prior centred on
its registered domain's estimate, each domain on its public suffix's estimate, and each suffix on the global rate. The
prior strength at each level is estimated from the variance between its groups. A host with few labels is therefore
shrunk towards its domain's estimate, while a host with many labels is scored mostly on its own data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "gov.uk",
    "org.uk",
)
HOST_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of labelled pages.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[Rule] = (),
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` to pages with a ``url``.

    ``outcomes`` holds the ``url`` and ``bad`` flag of labelled pages. The longest matching rule applies, with ``block``
    taking precedence on ties. If no rule matches, a page is blocked when the lower credible bound (at ``confidence``)
    of its host's bad-page rate exceeds ``max_bad_share``. An unlabelled host uses the prior of its domain or suffix.

    A null URL, or one without ``://``, gets an empty host and path. Null outcomes are ignored and duplicates are all
    counted. With no outcomes, every host has a flat prior. Every input page is returned, and the added columns replace
    existing columns with the same names.
    """
    parsed_pages = pages.select(
        F.struct("*").alias("page"),
        _url_host("url").alias("host"),
        _url_part("url", 2).alias("path"),
    )
    reputation = compute_host_reputation(
        parsed_pages.select("host").distinct(), outcomes, confidence, suffixes
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    classified_pages = lookup_join(parsed_pages, reputation, ["host"]).withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        }
    )
    added_columns = ["host", "path", "rule", "verdict", "bad_share", "bad_share_bound"]
    passthrough_columns = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_columns
    ]
    return classified_pages.select(*passthrough_columns, *added_columns)


def compute_host_reputation(
    hosts: DataFrame, outcomes: DataFrame, confidence: float, suffixes: Sequence[str]
) -> DataFrame:
    """Return each ``host`` with its posterior mean ``bad_share`` and lower credible bound ``bad_share_bound``."""
    by_host = outcomes.filter("bad IS NOT NULL").groupBy(_url_host("url").alias("host"))
    outcome_counts = by_host.agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad")
    )
    requested_hosts = hosts.selectExpr(
        "host", "0L AS n", "0L AS n_bad", "true AS asked"
    )
    counts = materialize(
        _with_host_levels(
            outcome_counts.withColumn("asked", F.lit(False)).unionByName(
                requested_hosts
            ),
            suffixes,
        )
    )

    n, n_bad = counts.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum("n_bad"))
    ).first()
    estimates = None
    for depth in range(len(HOST_LEVELS)):
        level_counts = counts.groupBy(*HOST_LEVELS[: depth + 1]).agg(
            F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
        )
        if estimates is None:
            level_counts = level_counts.withColumn(
                "prior", F.lit((n_bad + 1) / (n + 2))
            )
        else:
            level_counts = lookup_join(
                level_counts,
                estimates.selectExpr(*HOST_LEVELS[:depth], "bad_share AS prior"),
                HOST_LEVELS[:depth],
            )
        strength = _estimate_prior_strength(level_counts, HOST_LEVELS[:depth])
        weight = F.col("n") + strength
        mean = (F.col("n_bad") + strength * F.col("prior")) / weight
        estimates = level_counts.select(
            *HOST_LEVELS[: depth + 1], mean.alias("bad_share"), weight.alias("weight")
        )

    lower_bound = _beta_lower_bound(
        F.col("bad_share"), F.col("weight"), confidence
    ).alias("bad_share_bound")
    return (
        counts.filter("asked")
        .join(estimates, "site")
        .select("host", "bad_share", lower_bound)
    )


def _estimate_prior_strength(
    level_counts: DataFrame, parent_columns: Sequence[str]
) -> float:
    """Estimate the beta prior's strength, in pages, from the ANOVA estimator of the intraclass correlation."""
    parent_stats = (
        level_counts.filter("n > 0")
        .groupBy(*parent_columns)
        .agg(
            F.expr("count(*) - 1 AS between_df"),
            F.expr("sum(n) - count(*) AS within_df"),
            F.expr(
                "sum(n_bad / n * n_bad) - sum(n_bad) / sum(n) * sum(n_bad) AS between"
            ),
            F.expr("sum(n_bad - n_bad / n * n_bad) AS within"),
            F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS size"),
        )
    )
    totals = parent_stats.agg(
        *map(F.sum, ("between_df", "within_df", "between", "within", "size"))
    )
    between_dof, within_dof, between_ss, within_ss, adjusted_size = totals.first()
    if not between_dof or not within_dof:
        return MIN_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - between_dof * within_var) / adjusted_size
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def _beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile from the first three cumulants of its log-odds (Wilson-Hilferty)."""

    def log_gamma_cumulants(shape: Column) -> tuple[Column, Column, Column]:
        """Return the cumulants of a log-gamma variable, closely approximating the first three polygamma functions."""
        shape, shifted = F.greatest(shape, F.lit(1e-9)), shape + 0.5
        return (
            F.log(shifted) - 1 / shape,
            1 / shifted + 1 / shape**2,
            -1 / shifted**2 - 2 / shape**3,
        )

    z = NormalDist().inv_cdf(confidence)
    bad_cumulants = log_gamma_cumulants(mean * weight)
    good_cumulants = log_gamma_cumulants((1 - mean) * weight)
    variance = bad_cumulants[1] + good_cumulants[1]
    scaled_skew = (bad_cumulants[2] - good_cumulants[2]) / variance**1.5 / 6
    skew_correction = scaled_skew * (z + scaled_skew)
    log_odds = (
        bad_cumulants[0]
        - good_cumulants[0]
        - F.sqrt(variance)
        * (z + scaled_skew)
        * ((skew_correction - 1.5) ** 2 / 3 + 0.25)
    )
    return 1 / (1 + F.exp(-log_odds))


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (host without userinfo, port or trailing dot), its registered ``domain`` and public ``suffix``."""
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]*"])
    site = F.col("site")
    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(site.rlike(_IP_ADDRESS_PATTERN), site).otherwise(
                F.regexp_extract(
                    site, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))$", 1
                )
            ),
            "suffix": F.when(site.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
                F.regexp_extract(site, rf"(?:^|\.)({suffix_pattern})$", 1)
            ),
        }
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    candidates = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*candidates)


def _url_part(url_col: str, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, group), F.lit("")
    )


def _url_host(url_col: str) -> Column:
    return F.translate(_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)
