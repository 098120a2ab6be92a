"""Test URL rules and host reputation scoring. All hosts here are fake test values."""

import numpy as np
import pytest

from tallyband.llm import queries
from tallyband.llm.duckdb_sql import URL_FILTER
from tallyband.llm.urls import Rule, classify_urls
from tallyband.sources.literal import create_literal_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def run_url_classification(spark, page_rows, label_counts=(), rules=()):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, page_rows, "page_id long, url string")
    )
    labelled_rows = [
        (f"http://{host}/", i < bad_count)
        for host, bad_count, total in label_counts
        for i in range(total)
    ]
    labelled_rows += [(None, True), ("no host", True), ("http://unlabelled.org/", None)]
    return classify_urls(
        pages_df,
        with_conflicting_columns(
            create_literal_df(spark, labelled_rows, "url string, bad boolean")
        ),
        rules,
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/\nx", "example.com", "/EN/\nx", "com/", "allow"),
        ("https://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://É.NET/fr/#a", "É.net", "/fr/", "net/fr/", "block"),
        ("x://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("x://tie.org/", "tie.org", "/", "tie.org/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    rules = [
        *queries.URL_RULES,
        Rule("allow", "tie.org", "/"),
        Rule("block", "tie.org", "/"),
    ]
    classified_df = run_url_classification(
        spark, [(None, case[0]) for case in cases], rules=rules
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark):
    def classify_hosts(hosts) -> dict[str, str]:
        classified_df = run_url_classification(
            spark,
            [(1, f"http://{host}/") for host in hosts],
            label_counts,
            [Rule("allow", "h2.spam.co.uk", "/")],
        )
        return dict(collect_sorted_rows(classified_df.select("host", "verdict")))

    label_counts = [
        (f"h{host}.good{site}.org", host % 2, 20)
        for site in range(12)
        for host in range(4)
    ]
    label_counts += [(f"h{host}.spam.co.uk", 19, 20) for host in range(4)]
    label_counts += [
        ("a.fine.co.uk", 0, 90),
        ("once.good1.org", 1, 1),
        ("10.0.0.1", 50, 50),
        ("11.0.0.1", 0, 50),
    ]
    expected = dict.fromkeys(
        ["new.spam.co.uk", "me@h1.spam.co.uk.:8080", "10.0.0.1"], "block"
    )
    expected |= dict.fromkeys(
        [
            "once.good1.org",
            "new.fine.co.uk",
            "new.example",
            "11.0.0.1",
            "h2.spam.co.uk",
        ],
        "allow",
    )
    assert classify_hosts(expected) == expected

    # Once labelled hosts diverge from their domains, the domain prior alone is too weak to block a host.
    label_counts += [("hacked.good2.org", 60, 60), ("clean.spam.co.uk", 0, 15)]
    expected = {
        "hacked.good2.org": "block",
        "clean.spam.co.uk": "allow",
        "new.spam.co.uk": "allow",
    }
    assert classify_hosts(expected) == expected


def test_lower_bound_approximates_posterior_quantile(spark):
    (row,) = run_url_classification(
        spark, [(1, "http://a.org/")], [("a.org", 300, 1000)]
    ).collect()
    posterior_samples = np.random.default_rng(0).beta(
        row.bad_share * 2000, (1 - row.bad_share) * 2000, 100_000
    )
    assert row.bad_share == pytest.approx(0.3, abs=1e-3)
    assert row.bad_share_bound == pytest.approx(
        np.quantile(posterior_samples, 0.05), abs=1e-3
    )


def test_url_filter_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(queries.url_filter(spark, medium_dir), URL_FILTER, medium_dir)


def test_empty_input_returns_no_rows(spark):
    assert run_url_classification(spark, []).isEmpty()
