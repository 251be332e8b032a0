"""URL filtering by explicit rules and by the empirical-Bayes reputation of hosts.

The share of bad pages is modelled as beta-binomial at three levels: a host varies around its registered domain, a
domain around its public suffix, and a suffix around the whole crawl. How much they vary is estimated from the data.
A host with few labels so inherits the reputation of its neighbours, and is blocked only if even the lower bound of
its posterior is too high. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import as_column, quoted
from canlake.operators.joins import join_lookup
from canlake.workspace import checkpoint_and_aggregate

URL_PARTS = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Common public suffixes of more than one label. Pass the whole Public Suffix List for a real crawl.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)
# The weight of a prior, in pages: its limits, and its value where the data cannot tell.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path begins with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if, with this confidence, more than `max_bad_share` of its pages are bad."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    reputation: ReputationConfig = ReputationConfig(),
    url_col: str = "url",
    bad_col: str = "bad",
) -> DataFrame:
    """Every page with its `host`, `path`, fitting `rule`, `bad_share`, `bad_share_low` and `verdict`.

    `bad_col` is true or false where a page's outcome is known, else null; each row counts once. The longest fitting
    rule decides, and of equally long ones a block; without one, the host's reputation does. A null URL or one without
    `://` has an empty host and path. Input columns named like the new ones are replaced.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    url = F.col(quoted(url_col))
    hosts = compute_host_reputations(
        pages.select(
            extract_host(url).alias("host"), F.col(quoted(bad_col)).alias("bad")
        ),
        reputation,
    )
    pages = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).drop("bad_share", "bad_share_low")
    pages = join_lookup(
        pages, hosts.select("host", "bad_share", "bad_share_low"), ["host"], "left"
    )
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(
        F.col("bad_share_low") > reputation.max_bad_share, "block"
    ).otherwise("allow")
    return pages.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], by_reputation)}
    )


def compute_host_reputations(
    outcomes: DataFrame, reputation: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """For pages (`host`, `bad`), each host's `domain`, `suffix`, counts and posterior.

    The posterior is Beta(`alpha`, `beta`), with mean `bad_share` and lower bound `bad_share_low`. The prior that a
    level hands down leaves out the pages of the level below, so that no page counts twice.
    """
    bad = F.col("bad").cast("boolean")
    hosts = outcomes.groupBy("host").agg(
        F.count(bad).alias("host_pages"), F.count_if(bad).alias("host_bad")
    )
    hosts = hosts.withColumns(
        _extract_domain_and_suffix(F.col("host"), reputation.long_suffixes)
    )
    hosts, (pages, bad_pages) = checkpoint_and_aggregate(
        hosts, F.struct(F.sum("host_pages"), F.sum("host_bad"))
    )
    overall = ((bad_pages or 0) + 0.5) / ((pages or 0) + 1)

    def totals(level: str) -> DataFrame:
        return hosts.groupBy(level).agg(
            *(
                F.sum(f"host_{what}").alias(f"{level}_{what}")
                for what in ("pages", "bad")
            )
        )

    counted = join_lookup(
        join_lookup(hosts, totals("domain"), ["domain"]), totals("suffix"), ["suffix"]
    )
    counted = counted.withColumns(
        {"all_pages": F.lit(pages or 0), "all_bad": F.lit(bad_pages or 0)}
    )
    levels = [
        ("suffix", "all", "domain"),
        ("domain", "suffix", "host"),
        ("host", "domain", None),
    ]
    spreads = F.struct(
        *(
            _intraclass_correlation(level, parent).alias(level)
            for level, parent, _ in levels
        )
    )
    counted, correlations = checkpoint_and_aggregate(counted, spreads)

    mean = F.lit(overall)
    for level, _, child in levels:
        own_pages, own_bad = (
            F.col(f"{level}_{what}") - (F.col(f"{child}_{what}") if child else 0)
            for what in ("pages", "bad")
        )
        strength = _prior_strength(correlations[level])
        alpha = strength * mean + own_bad
        weight = strength + own_pages
        mean = alpha / weight
    posterior = counted.select(
        "host",
        "domain",
        "suffix",
        F.col("host_pages").alias("n_labelled"),
        F.col("host_bad").alias("n_bad"),
        alpha.alias("alpha"),
        (weight - alpha).alias("beta"),
        mean.alias("bad_share"),
    )
    return posterior.withColumn(
        "bad_share_low",
        beta_lower_bound(F.col("alpha"), F.col("beta"), reputation.confidence),
    )


def extract_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case."""
    host = F.translate(
        F.regexp_extract(as_column(url), URL_PARTS, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    return F.coalesce(host, F.lit(""))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(as_column(url), URL_PARTS, 2), F.lit(""))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with this confidence, by Paulson's (1942) cube-root approximation.

    The approximation needs `beta` of a half or more. A smaller one is raised, which errs toward a lower bound.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    excess = (1 - a) ** 2 - z**2 * a
    odds = (
        alpha
        / beta
        * (excess / ((1 - a) * (1 - b) + z * F.sqrt(excess * b + (1 - b) ** 2 * a)))
        ** 3
    )
    return F.when((a < 1) & (excess > 0), odds / (1 + odds)).otherwise(0.0)


def _intraclass_correlation(level: str, parent: str) -> Column:
    """An aggregate over hosts: how much two pages of one group resemble each other beyond their parent's share.

    This is the method of moments for the beta-binomial (Kleinman, 1973), pooled over parents. A group's term is
    spread over its hosts by their share of its pages, so one pass over the hosts serves every level.
    """
    pages = F.col(f"{level}_pages")
    parent_pages = F.col(f"{parent}_pages")
    share = F.col(f"{level}_bad") / pages
    parent_share = F.col(f"{parent}_bad") / parent_pages
    noise = (
        parent_share
        * (1 - parent_share)
        * (1 - pages / parent_pages)
        * parent_pages
        / (parent_pages - 1)
    )
    # A group counts by its pairs of pages, but levels off so that one huge group cannot decide alone.
    weight = F.col("host_pages") / (pages + DEFAULT_STRENGTH) ** 2 * (pages - 1)

    def total(term: Column) -> Column:
        return F.sum(F.when((pages > 1) & (pages < parent_pages), weight * term))

    return F.try_divide(
        total((share - parent_share) ** 2 - noise / pages),
        total(noise * (1 - 1 / pages)),
    )


def _prior_strength(correlation: float | None) -> float:
    if correlation is None:
        return DEFAULT_STRENGTH
    return max(1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)


def _extract_domain_and_suffix(
    host: Column, long_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Credentials, port and a final dot are ignored. An IP address is its own domain, and has the empty suffix."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        of_length = [
            suffix for suffix in long_suffixes if suffix.count(".") + 1 == count
        ]
        labels = F.when(
            F.substring_index(name, ".", -count).isin(of_length), count
        ).otherwise(labels)
    suffix, domain = (
        F.call_function("substring_index", name, F.lit("."), -labels - more)
        for more in (0, 1)
    )
    is_address = name.rlike(r"^([0-9.]+|\[.*\])$")
    return {
        "domain": F.when(is_address, name).otherwise(domain),
        "suffix": F.when(is_address, "").otherwise(suffix),
    }


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
