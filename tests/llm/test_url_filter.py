"""Test URL rules against a Python reference, and reputation scoring against synthetic good and bad hosts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from faretide.llm import queries
from faretide.llm.url_filter import UrlFilter, estimate_prior_strength
from faretide.operators import joins
from faretide.sources.scratch import inline_table
from tests.llm.support import query_duckdb, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, rows


def judge(spark, urls, labels=(), rules=queries.URL_RULES):
    return UrlFilter().judge(
        with_clashing_columns(
            inline_table(spark, list(urls), "page_id long, url string")
        ),
        inline_table(spark, rules, "verdict string, host string, path string"),
        inline_table(spark, labels, "url string, bad boolean"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "a/b?://NET/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
        "://É."
        + "a." * 50_000
        + "net/es/": ("É." + "a." * 50_000 + "net", "/es/", "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    urls = [*enumerate(cases), *[(None, "http://awww.example.com/en/")] * 300]
    actual = rows(judge(spark, urls), "page_id", "host", "path", "rule", "verdict")
    assert_same_rows(actual, [(page_id, *cases[url]) for page_id, url in urls])


def test_hosts_inherit_reputation_and_sparse_evidence_does_not_block(spark):
    def make_labels(host, n_bad, n_good):
        return [
            (f"http://{host}/", is_bad) for is_bad in [True] * n_bad + [False] * n_good
        ]

    labels = [
        label
        for d in range(12)
        for h in range(3)
        for label in make_labels(f"h{h}.site{d}.org", h, 20)
    ]
    labels += [
        label for h in range(4) for label in make_labels(f"h{h}.spam.org", 19, 1)
    ]
    labels += (
        make_labels("hacked.site0.org", 80, 1)
        + make_labels("unlucky.org", 1, 0)
        + make_labels("spam.com", 50, 0)
    )
    expected = {
        **dict.fromkeys(["h0.spam.org", "new.spam.org", "hacked.site0.org"], "block"),
        **dict.fromkeys(
            [
                "h0.site0.org",
                "new.site1.org",
                "unlucky.org",
                "unknown.test",
                "spam.com",
            ],
            "allow",
        ),
    }
    verdicts_df = judge(
        spark,
        enumerate(f"http://{host}/" for host in expected),
        [*labels, (None, None)],
    )
    assert dict(rows(verdicts_df, "host", "verdict")) == expected


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(1)
    parents = rng.integers(0, 2, 4000)
    n_labelled = rng.integers(1, 80, 4000)
    n_bad = rng.binomial(n_labelled, rng.beta(4 + 4 * parents, 16 - 4 * parents))
    groups = inline_table(
        spark,
        np.c_[parents, n_labelled, n_bad].tolist(),
        "parent long, labelled long, bad long",
    )
    assert estimate_prior_strength(groups) == pytest.approx(20, rel=0.12)


def test_extracts_registered_domains_and_suffixes(spark):
    cases = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me@a.shop.org.:8080": ("shop.org", "org"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[::1]": ("[::1]", ""),
    }
    domain = UrlFilter().registered_domain(col("host"))
    hosts = inline_table(spark, [(host,) for host in cases], "host string")
    assert rows(hosts.select(domain, UrlFilter.suffix(domain))) == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert rows(judge(spark, [], rules=[])) == []


def test_handles_skewed_documents_and_host_suffixes_without_broadcasting_all_rules(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    # Synthetic URLs with key skew: a third of the pages reference the only bad document.
    cases = [("http://spam.org/0", "block")] * 100 + [
        ("http://plain.net/about", "allow")
    ] * 100
    cases += [(f"http://h{n}.net/en/{n}", "allow") for n in range(1, 50)] + [
        ("http://example.com/en/1", "block")
    ]
    cases += [(f"http://h{n}.net/es/{n}", "block") for n in range(1, 51)]
    pages = inline_table(
        spark,
        [(n, url) for n, (url, _) in enumerate(cases)],
        "page_id long, url string",
    )
    labels = [(None, 0, 1), *((n, int(n > 0), 0) for n in range(51))]
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    inline_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    actual = rows(queries.url_filter(spark, str(tmp_path)), "page_id", "verdict")
    assert_same_rows(actual, [(n, verdict) for n, (_, verdict) in enumerate(cases)])


def test_query_applies_url_rules_without_python_udfs(spark, corpus_dir):
    result = queries.url_filter(spark, corpus_dir)
    urls = dict(query_duckdb("SELECT page_id, url FROM pages", corpus_dir))
    for row in result.collect():
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert f"://{row.host}{row.path}".lower() in urls.pop(row.page_id).lower()
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
    assert not urls and "Python" not in physical_plan(result)
