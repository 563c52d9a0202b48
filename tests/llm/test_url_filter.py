"""Tests for URL rules, and for reputation scores against a direct PageRank solution. All hosts are fictional."""

import random

import numpy as np

from acreline.llm.link_rank import compute_exposure, compute_trust_scores
from acreline.llm.queries import url_verdicts
from acreline.llm.recipes import CRAWL_POLICY
from acreline.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlPolicy, classify_urls
from tests.llm.support import PAGE_SCHEMA, create_df, sorted_rows, with_extra_columns


def reference_pagerank(
    weights: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    restart = seeds / seeds.sum()
    transition_matrix = np.array(
        [row / row.sum() if row.any() else restart for row in weights]
    )
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * transition_matrix.T, (1 - damping) * restart
    )


def test_trust_scores_match_reference_pagerank(spark):
    rng = random.Random(3)
    weights = np.zeros((30, 30))
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(30)]), rng.randint(1, 4))
        for _ in range(70)
    ]
    for source, target, weight in edges:
        weights[source, target] += weight
    invalid_edges = [(None, 1, 1), (1, None, 1), (1, 2, None), (1, 2, -5)]
    scores_df = compute_trust_scores(
        create_df(spark, "source int, target int, weight int", edges + invalid_edges),
        create_df(
            spark,
            "host int, trust double, distrust double",
            [(1, 1, None), (2, 3, 0), (0, 0, 1), (None, 1, 1)],
        ),
        damping=0.5,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in scores_df.collect():
        actual[host] = host_scores
    one_hot = np.eye(30)
    assert (
        np.abs(
            actual[:, 0] - reference_pagerank(weights, one_hot[1] + 3 * one_hot[2], 0.5)
        ).sum()
        < 2e-3
    )
    assert (
        np.abs(actual[:, 1] - reference_pagerank(weights.T, one_hot[0], 0.5)).sum()
        < 2e-3
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/es/", "example.org", "/es/", "example.org/es/", BLOCK),
        ("https://example.org/es/", "example.org", "/es/", "example.org/es/", BLOCK),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://myexample.org/es/1#://x", "myexample.org", "/es/1", "org/", ALLOW),
        ("https://other.org?/es/", "other.org", "", None, ALLOW),
        (
            "ftp://É.com/de/" + "x" * 100_000,
            "É.com",
            "/de/" + "x" * 100_000,
            "com/de/",
            BLOCK,
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("://com/fr/\n", "com", "/fr/\n", "com/fr/", ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_extra_columns(
        create_df(spark, PAGE_SCHEMA, [(None, case[0], None) for case in cases]),
        "host",
        "path",
        "rule",
        "id",
    )
    classified_df = classify_urls(pages_df, CRAWL_POLICY).select(
        "host", "path", "rule", "verdict"
    )
    assert sorted_rows(classified_df.collect()) == sorted_rows(
        case[1:] for case in cases
    )


def test_blocks_host_linking_to_spam_unless_linked_from_trusted_host(spark):
    html_by_host = {
        "library.org": '<a href="https://reporter.net/story">',
        "reporter.net": "<A class=x HREF='//Casino-Royal.net'>",
        "farm.net": '<a href=http://casino-royal.net/a><a href="/self">',
        "critic.net": '<a href="http://casino-royal.net" rel="noopener nofollow">',
        "casino-royal.net": '<a href="http://victim.net">',
        "victim.net": "",
        "listed.net": "",
    }
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"http://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ],
    )
    seeds_df = create_df(
        spark, "host string, trust double, distrust double", [("listed.net", 0, 1)]
    )
    policy = UrlPolicy(rules=[UrlRule(ALLOW, "org")], min_distrust=0.5)
    verdicts = dict(
        classify_urls(pages_df, policy, seeds_df).select("host", "verdict").collect()
    )
    assert {host for host in html_by_host if verdicts[host] == BLOCK} == {
        "casino-royal.net",
        "farm.net",
        "listed.net",
    }


def test_blocks_large_link_farm_despite_low_per_host_distrust(spark):
    spam_hosts = {"casino.net": [], "poker.net": [], "pills.net": []}
    link_farm = {f"farm{n}.net": ["casino.net"] for n in range(100)} | {
        "feeder.net": ["farm1.net", "farm2.net"]
    }
    legitimate_hosts = {
        "library.org": ["reporter.net"],
        "reporter.net": ["casino.net"],
        "portal.net": ["casino.net", *(f"shop{n}.net" for n in range(9))],
        "reader.net": ["portal.net"],
    }
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for n, (host, targets) in enumerate(
            (spam_hosts | link_farm | legitimate_hosts).items()
        )
    ]
    classified_rows = classify_urls(
        create_df(spark, PAGE_SCHEMA, rows), CRAWL_POLICY
    ).collect()
    assert all(
        row.distrust < CRAWL_POLICY.min_distrust
        for row in classified_rows
        if row.host in link_farm
    )
    assert {row.host for row in classified_rows if row.verdict == BLOCK} == {
        *spam_hosts,
        *link_farm,
    }


def test_detects_spam_with_ports_uncrawled_seeds_and_long_hostnames(spark, tmp_path):
    padding = "<p>" + "filler " * 300_000
    links = {
        "casino.net": "",
        "ported.net": "casino.net:443",
        "login.net:8080": "guest@Casino.NET.",
        "uncrawled.net": "poker-bets.net",
        f"casino.{'a' * 260}.net": "",
        f"{'b' * 100_000}.net": "casino.net",
        "plain.net": "harmless.net",
    }
    pages = [
        (n, f"http://{host}/", f'{padding}<a href="//{target}/">')
        for n, (host, target) in enumerate(links.items())
    ]
    create_df(spark, PAGE_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = dict(
        url_verdicts(spark, str(tmp_path)).select("host", "verdict").collect()
    )
    assert verdicts == dict.fromkeys(links, BLOCK) | {"plain.net": ALLOW}


def test_exposure_matches_linear_system_solution(spark):
    rng = random.Random(6)
    weights = np.zeros((20, 20))
    edges = [
        (rng.randrange(2, 15), rng.randrange(20), rng.randint(1, 3)) for _ in range(60)
    ]
    for source, target, weight in edges:
        weights[source, target] += weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    hosts_df, seeds_df = (
        create_df(spark, "host int", [(host,) for host in host_ids])
        for host_ids in (range(2, 15), range(2))
    )
    actual = dict(
        compute_exposure(
            create_df(spark, "source int, target int, weight int", edges),
            hosts_df,
            seeds_df,
            0.5,
        ).collect()
    )
    expected = np.linalg.solve(np.eye(20) - 0.5 * transition_matrix, np.arange(20) < 2)
    assert (
        max(
            abs(actual.get(host, 0) - probability)
            for host, probability in enumerate(expected)
        )
        < 1e-3
    )


def test_empty_input(spark):
    assert (
        classify_urls(create_df(spark, PAGE_SCHEMA, []), CRAWL_POLICY).collect() == []
    )
