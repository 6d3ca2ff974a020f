"""Tests for URL rules, and for host reputation against closed-form personalized PageRank. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosswake.llm.definitions import URL_RULE_MATCHES_SQL
from crosswake.llm.queries import URL_RULES, url_verdicts
from crosswake.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    compute_host_reputation,
    classify_urls,
    extract_linked_hosts,
)
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    frame,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_query_applies_rules_and_classifies_every_page(spark, corpus_dir, corpus_db):
    verdicts = url_verdicts(spark, corpus_dir)
    assert_same_rows(
        verdicts.dropna().drop("trust", "distrust"),
        corpus_db.sql(URL_RULE_MATCHES_SQL).to_arrow_table(),
    )
    assert verdicts.filter(F.col("verdict").isin(ALLOW, BLOCK)).count() == len(
        corpus_db.table("pages")
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://Ä.com?u=http://a.net/es/": ("Ä.com", "", None, ALLOW),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
        "a.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(n, url, None if n % 2 else LONG_TEXT) for n, url in enumerate(cases)]
    classified_df = classify_urls(
        with_conflicting_columns(
            frame(spark, [*rows, (None, "", ""), (None, "", "")], PAGES_SCHEMA)
        ),
        URL_RULES,
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]
    assert actual == [*cases.values(), cases[""], cases[""]]


def test_extracts_hosts_only_from_external_anchor_links(spark):
    html = """<a href="/here"><A class=x HREF='//B.test/x'><a href=https://c.test><a href="http://c.test?q">
        <a data-href="http://d.test"><link href="http://e.test"><a href="mailto:f@f.test">"""
    assert spark.range(1).select(extract_linked_hosts(F.lit(html))).first()[0] == [
        "b.test",
        "c.test",
    ]


def test_distrust_propagates_backward_and_blocks_unless_outweighed_by_trust(spark):
    links = {
        "good": ["critic"],
        "critic": ["bad", "bad"],
        "feeder": ["bad"],
        "farm": ["feeder"],
        "bad": ["victim"],
        "victim": [],
        "island": ["island"],
    }
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    classified_df = classify_urls(
        frame(spark, rows, PAGES_SCHEMA),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")],
    )
    rows_by_host = {
        row.host.removesuffix(".test"): row for row in classified_df.collect()
    }
    assert {host for host, row in rows_by_host.items() if row.verdict == BLOCK} == {
        "bad",
        "feeder",
        "farm",
    }
    assert (
        rows_by_host["critic"].trust,
        rows_by_host["critic"].distrust,
    ) == pytest.approx((0.85, 0.85 / 2))
    assert (
        rows_by_host["farm"].distrust == pytest.approx(0.85**2 / 2)
        and rows_by_host["farm"].rule is None
    )


def collect_host_reputation(spark, links, seeds):
    edges = frame(
        spark,
        [(*link, 1) for link in links],
        "source string, target string, weight int",
    )
    return {
        row.host: row
        for row in compute_host_reputation(
            edges, frame(spark, seeds, "host string, verdict string")
        ).collect()
    }


def test_unrelated_seeds_do_not_affect_reputation(spark):
    links = [
        ("good", "critic"),
        ("critic", "bad"),
        ("feeder", "bad"),
        ("farm", "feeder"),
    ]
    seeds = [("good", ALLOW), ("bad", BLOCK)]
    unrelated_seeds = [
        (f"{verdict}{n}", verdict) for verdict in (ALLOW, BLOCK) for n in range(3_000)
    ]
    baseline = collect_host_reputation(spark, links, seeds)
    with_unrelated_seeds = collect_host_reputation(
        spark, links, seeds + unrelated_seeds
    )
    assert baseline["farm"].host_verdict == BLOCK
    assert {host: with_unrelated_seeds.get(host) for host in baseline} == baseline


def test_distrust_blocks_host_after_fan_out_and_fan_in(spark):
    links = [
        link
        for n in range(10_000)
        for link in [("farm", f"feeder{n}"), (f"feeder{n}", "bad")]
    ]
    reputation = collect_host_reputation(
        spark, links, [("bad", BLOCK), *((f"good{n}", ALLOW) for n in range(200))]
    )
    assert reputation["farm"].host_verdict == BLOCK and reputation[
        "farm"
    ].distrust == pytest.approx(0.85**2)


def test_reputation_matches_personalized_pagerank_on_graph_with_hub(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (40, 40)) * (rng.random((40, 40)) < 0.02)
    weights[:, 1] = 1
    np.fill_diagonal(weights, 0)
    edges = [(str(a), str(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    reputation = compute_host_reputation(
        frame(spark, edges, "source string, target string, weight int"),
        frame(
            spark,
            [("0", ALLOW), ("0", ALLOW), ("1", BLOCK), (None, BLOCK)],
            "host string, verdict string",
        ),
        PropagationConfig(damping=0.4, tolerance=1e-3),
    ).collect()
    for column, seed, adjacency in [("trust", 0, weights), ("distrust", 1, weights.T)]:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        actual = np.zeros(40)
        actual[[int(row.host) for row in reputation]] = [
            row[column] for row in reputation
        ]
        assert actual == pytest.approx(
            np.linalg.solve(np.eye(40) - 0.4 * transition_matrix.T, np.eye(40)[seed]),
            abs=2e-3,
        )
