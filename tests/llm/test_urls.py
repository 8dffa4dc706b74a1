"""Tests for URL rules and the weighted term blocklist. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    with_conflicting_columns,
)
from tillbook.common.frames import create_local_df
from tillbook.llm import queries
from tillbook.llm.urls import (
    DEFAULT_TERM_BLOCKLIST,
    UrlRule,
    TermBlocklist,
    classify_urls,
)


def find_terms_by_regex(text: str, terms) -> list[str]:
    return sorted(
        term
        for term in terms
        if re.search(rf"(?<![^\W\d_]){re.escape(term)}(?![^\W\d_])", text.lower())
    )


def expected_verdict(url: str) -> tuple[str, str, str | None, str]:
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.lower(), slash + path
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matching_rules:
        rule = max(matching_rules, key=lambda rule: len(rule.host + rule.path))
        return host, path, rule.host + rule.path, rule.verdict
    weight = sum(
        DEFAULT_TERM_BLOCKLIST.weights[term]
        for term in find_terms_by_regex(url, DEFAULT_TERM_BLOCKLIST.weights)
    )
    return (
        host,
        path,
        None,
        "block" if weight >= DEFAULT_TERM_BLOCKLIST.limit else "allow",
    )


def verdicts_by_key(rows: list[dict], key: str) -> dict:
    return {
        row[key]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    }


def test_sample_verdicts_match_reference_without_shuffling_or_reading_html(
    spark, sample_dir
):
    result_df = queries.url_verdicts(spark, str(sample_dir))
    expected = {
        row["page_id"]: expected_verdict(row["url"])
        for row in read_sample_records(sample_dir, "pages")
    }
    assert verdicts_by_key(collect_records(result_df), "page_id") == expected
    assert {(rule is None, verdict) for _, _, rule, verdict in expected.values()} >= {
        (True, "block"),
        (False, "allow"),
    }
    assert not re.search("Exchange|html", get_executed_plan(result_df))


def test_classifies_edge_case_urls_by_rules_and_term_weights(spark):
    long_path = "/x" * 500_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.ÄB.Example.NET/en/A?q=/x#y": (
            "www.Äb.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://a.magnet/": ("a.magnet", "/", None, "allow"),
        "x://a.com/r\n/http://b.net/": ("a.com", "/r\n/http://b.net/", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://a.com/%43ASINO777": ("a.com", "/%43ASINO777", None, "block"),
        "http://essex-specialist.com/freedom-winter": (
            "essex-specialist.com",
            "/freedom-winter",
            None,
            "allow",
        ),
        "http://free.com/free/free": ("free.com", "/free/free", None, "allow"),
        "http://free.com/?q=poker": ("free.com", "/", None, "block"),
        "http://best-deal.com/": ("best-deal.com", "/", None, "allow"),
        "http://best-deal.com/click": ("best-deal.com", "/click", None, "block"),
        f"http://a.com{long_path}/viagra": (
            "a.com",
            f"{long_path}/viagra",
            None,
            "block",
        ),
    }
    pages_df = create_local_df(
        spark, [(url, "stale") for url in cases] * 2, "url STRING, verdict STRING"
    )
    rows = collect_and_check_conflicting_columns(
        classify_urls(with_conflicting_columns(pages_df), queries.SITE_RULES)
    )
    assert (len(rows), verdicts_by_key(rows, "url")) == (2 * len(cases), cases)


@given(
    st.text("ab-1é", max_size=30),
    st.sets(st.text("ab-", min_size=1, max_size=4), max_size=8),
)
def test_automaton_matches_per_term_regex_search(url, terms):
    assert TermBlocklist.of(soft=terms).terms_in(url) == find_terms_by_regex(url, terms)


def test_accepts_empty_input_without_rules_and_rejects_unknown_verdict(spark):
    pages_df = create_local_df(spark, [], "url STRING")
    assert classify_urls(pages_df).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, [UrlRule("net", "/", "maybe")])
