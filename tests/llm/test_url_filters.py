"""All hosts and credentials in this file are synthetic test data."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canlake.llm import queries
from canlake.llm.url_filters import (
    UrlRule,
    beta_lower_bound,
    filter_urls,
    compute_host_reputations,
)
from tests.llm.support import lower_ascii, add_conflicting_columns
from tests.support import collect_sorted_rows


def create_pages_df(spark, rows, column_name="url"):
    columns = {
        column_name: pa.array([row[0] for row in rows], pa.string()),
        "bad": pa.array([row[1] for row in rows], pa.bool_()),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_url_result(url):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = lower_ascii(host), re.split("[?#]", without_scheme[len(host) :])[0]
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def test_stored_pages_match_brute_force(spark, recorded_dir):
    stored_pages = pq.read_table(
        f"{recorded_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = collect_sorted_rows(
        queries.url_verdicts(spark, recorded_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sorted(
        (page["page_id"], *reference_url_result(page["url"])) for page in stored_pages
    )


def test_handles_edge_case_urls_and_applies_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "x://net",
            "x://net/",
            "http://a.net?q=/en/",
            "http://planet/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/1#top",
            "http://example.net/EN/",
            "http://notexample.net/en/",
            "a://É.org/fr/\n",
        ),
        *(
            "http://example.com/de",
            "http://example.com:80/de/",
            "http://a.org/x?u=http://b.net/",
            "x://net/",
        ),
    ]
    verdicts_df = filter_urls(
        add_conflicting_columns(
            create_pages_df(spark, [(url, None) for url in urls]),
            "HOST",
            "rule",
            "alpha",
        ),
        queries.URL_RULES,
    )
    actual = collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict", "alpha"
    )
    assert actual == [
        (url, *reference_url_result(url), "extra") for url in [None, *sorted(urls[1:])]
    ]
    assert filter_urls(create_pages_df(spark, [])).collect() == []


def test_hosts_inherit_domain_reputation(spark):
    rows = [
        (f"h{page % 4}.good{site}.co.uk", page == site % 40)
        for site in range(30)
        for page in range(40)
    ]
    rows += [
        (f"h{page % 4}.spam{site}.co.uk", page > 1)
        for site in range(4)
        for page in range(40)
    ]
    expected = {
        "h0.spam0.co.uk": "block",
        "user:secret@new.spam1.co.uk:8080": "block",
        "h0.spam2.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "unlucky.example": "allow",
        "unknown.co.uk": "allow",
    }
    rows += [(host, host.startswith("unlucky") or None) for host in expected]
    verdicts_df = filter_urls(
        create_pages_df(spark, [(f"http://{host}/", is_bad) for host, is_bad in rows]),
        [UrlRule("allow", "spam2.co.uk")],
    )
    assert (
        dict(
            collect_sorted_rows(
                verdicts_df.where(F.col("host").isin(*expected)), "host", "verdict"
            )
        )
        == expected
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rate_by_host = {}
    rows = []
    for domain in range(200):
        domain_mean = rng.beta(2, 5)
        for host in (f"h{i}.d{domain}.{('com', 'org')[domain % 2]}" for i in range(6)):
            true_rate_by_host[host] = rng.beta(15 * domain_mean, 15 * (1 - domain_mean))
            rows += [
                (host, bool(is_bad))
                for is_bad in rng.random(rng.integers(1, 20)) < true_rate_by_host[host]
            ]
    hosts_pdf = compute_host_reputations(
        create_pages_df(spark, rows, "host")
    ).toPandas()
    true_rates = hosts_pdf.host.map(true_rate_by_host)
    assert ((hosts_pdf.bad_share - true_rates) ** 2).mean() < 0.4 * (
        (hosts_pdf.n_bad / hosts_pdf.n_labelled - true_rates) ** 2
    ).mean()
    assert 0.9 < (hosts_pdf.bad_share_low <= true_rates).mean() < 0.99


def test_beta_lower_bound_approximates_quantile(spark):
    shape_params = [
        (a, b)
        for a in (0.01, 0.5, 1.0, 3.0, 20.0, 900.0)
        for b in (0.5, 1.0, 3.0, 20.0, 900.0)
    ]
    bounds_df = spark.createDataFrame(shape_params, "a double, b double").select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for a, b, bound in bounds_df.collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05), abs=0.015
        )
