"""Tests for data mixing: held-out classifier accuracy and expected token totals recomputed from sampling rates."""

import random
from collections import Counter

import numpy as np
import pytest

from acreline.llm.domains import fit_domain_model
from acreline.llm.mixing import (
    MixtureTargets,
    balance_source_shares,
    fit_mixture,
    resample,
)
from acreline.llm.queries import mixing_rates
from acreline.llm.recipes import QUALITY_WEIGHTS
from tests.llm.support import create_df, with_extra_columns

CORPUS_SCHEMA = "doc_id long, text string, source string, domain string"
RNG = random.Random(11)


def document(doc_id: int) -> tuple:
    """Generate a document of mostly common words and some domain-specific ones. About half share one source."""
    domain = RNG.choices(["code", "law", "web"], [1, 2, 7])[0]
    words = [
        f"{RNG.choice(['any', 'any', domain])}{RNG.randrange(12)}"
        for _ in range(RNG.randint(4, 40))
    ]
    return (
        doc_id,
        " ".join(words),
        RNG.choice(["hot", "hot", "hot", "a", "b", None]),
        domain,
    )


ROWS = [document(doc_id) for doc_id in range(1500)]


def totals(mixture) -> dict:
    return {(row.kind, row.name): row for row in mixture.totals.collect()}


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "a", "law"), (2, "any1", "a", None)]
    return fit_domain_model(
        create_df(spark, CORPUS_SCHEMA, [*map(document, range(600)), *invalid_rows])
    )


def test_expected_and_sampled_token_counts_meet_targets(spark, model):
    edge_cases = [
        (None, "law1 law2", "a", "law"),
        (-1, None, "a", None),
        (-2, " ", "a", None),
        ROWS[0],
    ]
    edge_cases += [(-3, "web1" + " " * 500_000 + "web2", "b", "web")]
    docs = with_extra_columns(
        create_df(spark, CORPUS_SCHEMA, ROWS + edge_cases),
        "tokens",
        "features",
        "doc",
        "mixed",
        "rate",
        "copy",
    )
    targets = MixtureTargets(
        {"code": 1, "law": 1, "web": 2, "unknown": 9},
        {"hot": 0.25, "a": 0.25},
        size=0.8,
        max_rate=6,
    )
    mixture = fit_mixture(docs, model, targets)
    rates = mixture.rates.collect()
    assert len(rates) == len(ROWS + edge_cases) and all(
        0 <= row.rate <= 6 * bool(row.n_tokens) for row in rates
    )
    assert len({(row.rate, row.copies) for row in rates if row.doc.id == 0}) == 1
    predictions = {
        row.doc.id: max(row.posteriors, key=row.posteriors.get) for row in rates
    }
    assert sum(predictions[row[0]] == row[3] for row in ROWS) > 0.95 * len(ROWS)

    budget = 0.8 * sum(len((row[1] or "").split()) for row in ROWS + edge_cases)
    expected_shares = Counter()
    for row in rates:
        for name, membership in [*row.posteriors.items(), (row.source, 1)]:
            expected_shares[name] += row.rate * row.n_tokens * membership / budget
    target_shares = {"code": 0.25, "law": 0.25, "web": 0.5, "hot": 0.25, "a": 0.25}
    assert {name: expected_shares[name] for name in target_shares} == pytest.approx(
        target_shares, abs=1.1e-3
    )
    assert totals(mixture)["domain", "law"].expected_tokens == pytest.approx(
        expected_shares["law"] * budget, rel=1e-5
    )

    mixed_df = resample(docs, mixture)
    assert mixed_df.columns == [*docs.columns, "rate_", "copy_"]
    sampled_rows = mixed_df.collect()
    assert {(row.rate, row.copy) for row in sampled_rows} == {("rate", "copy")}
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc.id for row in rates for _ in range(row.copies)
    )
    assert sum(
        len(row.text.split()) for row in sampled_rows if row.domain == "code"
    ) == pytest.approx(budget / 4, rel=0.15)


def test_infeasible_target_caps_rates_and_is_marked_missed(spark, model):
    mixture = fit_mixture(
        create_df(spark, CORPUS_SCHEMA, ROWS),
        model,
        MixtureTargets({"code": 1}, max_rate=2, tolerance=0.02),
    )
    rates = mixture.rates.collect()
    assert all(row.rate == 2 for row in rates if row.posteriors["code"] > 0.9)
    code_totals = totals(mixture)["domain", "code"]
    assert (
        code_totals.missed and code_totals.expected_tokens < code_totals.target_tokens
    )


def test_rates_match_dense_reference_solver(spark, model):
    targets = MixtureTargets(
        {"code": 3, "law": 1, "web": 1}, {"hot": 0.1}, tolerance=1e-4
    )
    mixture = fit_mixture(create_df(spark, CORPUS_SCHEMA, ROWS), model, targets)
    rows = mixture.rates.collect()
    tokens = np.array([row.n_tokens for row in rows])
    memberships = np.array(
        [
            [
                *map(r.posteriors.get, targets.domains),
                r.source == "hot",
                r.source != "hot",
            ]
            for r in rows
        ]
    )
    target_tokens = tokens.sum() * np.array([0.6, 0.2, 0.2, 0.1, 0.9])
    available_tokens = tokens @ memberships

    def compute_residuals(rates: np.ndarray) -> np.ndarray:
        return (tokens * rates) @ memberships - target_tokens

    rates, prev_rates, momentum_steps = np.ones(len(rows)), np.ones(len(rows)), 0
    for _ in range(mixture.steps):
        lookahead = rates + momentum_steps / (momentum_steps + 3) * (rates - prev_rates)
        prev_rates, rates = rates, (
            lookahead
            - memberships @ (compute_residuals(lookahead) / available_tokens) / 2
        ).clip(0)
        momentum_steps = (
            momentum_steps + 1
            if (compute_residuals(rates) ** 2 / available_tokens).sum()
            < (compute_residuals(prev_rates) ** 2 / available_tokens).sum()
            else 0
        )
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-5)
    assert (
        mixture.steps > 8
        and np.abs(compute_residuals(rates)).max() <= 1e-4 * tokens.sum()
    )


def test_domain_model_is_accurate_with_large_vocabulary(spark):
    rng = random.Random(1)

    def make_rows(count: int) -> list[tuple]:
        domains = rng.choices(["code", "law", "web"], k=count)
        word_lists = (
            [f"{prefix}{rng.randrange(3000)}" for prefix in [domain] * 3 + ["any"] * 20]
            for domain in domains
        )
        return [
            (n, " ".join(words), None, domain)
            for n, (words, domain) in enumerate(zip(word_lists, domains))
        ]

    domain_model = fit_domain_model(create_df(spark, CORPUS_SCHEMA, make_rows(6000)))
    held_out_rows = domain_model.with_posteriors(
        create_df(spark, CORPUS_SCHEMA, make_rows(1000))
    ).collect()
    assert sum(
        domain_model.domains[np.argmax(row.posteriors)] == row.domain
        for row in held_out_rows
    ) > 0.95 * len(held_out_rows)


def test_sample_corpus_meets_recipe_targets(spark, sample_dir):
    rates = mixing_rates(spark, sample_dir).toPandas()
    token_shares = rates["n_tokens"] * rates["rate"] / rates["n_tokens"].sum()
    assert {
        name: token_shares @ rates[f"p_{name}"] for name in QUALITY_WEIGHTS
    } == pytest.approx(QUALITY_WEIGHTS, abs=1.1e-3)
    assert list(token_shares.groupby(rates["source"]).sum()) == pytest.approx(
        [0.05] * 20, abs=1.1e-3
    )


def test_balances_unlabelled_corpus_and_caps_upsampling_of_rare_sources(spark):
    sources = ["hot"] * 70 + ["a"] * 26 + ["x", "y", "z", None]
    docs = create_df(
        spark,
        CORPUS_SCHEMA,
        [(n, "two words", source, None) for n, source in enumerate(sources)],
    )
    shares = balance_source_shares(docs, max_growth=3)
    assert dict(shares.collect()) == pytest.approx(
        {"a": 0.45, "hot": 0.45, "x": 0.03, "y": 0.03, "z": 0.03}
    )
    mixture = fit_mixture(
        docs, fit_domain_model(docs), MixtureTargets({"law": 1}, shares, tolerance=1e-4)
    )
    rates = dict(mixture.rates.select("source", "rate").collect())
    assert rates == pytest.approx(
        {"hot": 45 / 70, "a": 45 / 26, "x": 3, "y": 3, "z": 3, None: 1}, abs=0.01
    )


def test_short_text_source_reaches_target_share_unless_rate_is_capped(spark, caplog):
    rows = [
        (n, "word " * 99, "long", None) if n % 2 else (n, "word", "short", None)
        for n in range(20)
    ]
    docs = create_df(spark, CORPUS_SCHEMA, rows).coalesce(1)
    mixture = fit_mixture(
        docs, fit_domain_model(docs), MixtureTargets({}, balance_source_shares(docs))
    )
    rates = dict(mixture.rates.select("source", "rate").collect())
    assert rates == pytest.approx({"short": 50, "long": 50 / 99}, rel=0.01)
    assert "for a target" not in caplog.text

    fit_mixture(
        docs,
        fit_domain_model(docs),
        MixtureTargets({}, balance_source_shares(docs), max_rate=4),
    )
    assert "source short gets 40 tokens for a target of 500" in caplog.text


def test_all_sources_meet_targets_despite_skew(spark):
    sources = ["hot"] * 500 + [
        f"small{n}" for n in range(200) for _ in range(1 + n % 9)
    ]
    docs = create_df(
        spark,
        CORPUS_SCHEMA,
        [(n, "two words", source, None) for n, source in enumerate(sources)],
    ).coalesce(1)
    mixture = fit_mixture(
        docs, fit_domain_model(docs), MixtureTargets({}, balance_source_shares(docs))
    )
    copies_per_source = [
        total for _, total in mixture.rates.groupBy("source").sum("rate").collect()
    ]
    assert copies_per_source == pytest.approx([len(sources) / 201] * 201, rel=0.02)


def test_handles_empty_input(spark, model):
    docs = create_df(spark, CORPUS_SCHEMA, [])
    assert (
        resample(
            docs,
            fit_mixture(
                docs, model, MixtureTargets({"law": 1}, balance_source_shares(docs))
            ),
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureTargets({"law": -1})
