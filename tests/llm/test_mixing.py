"""Tests for domain classification and for fitting sampling rates to per-domain token targets."""

import numpy as np
import pytest

from studydays.llm import jobs, mixing
from studydays.llm.documents import read_documents, read_labels
from tests.llm import corpus


@pytest.fixture(scope="module")
def overlapping(spark):
    """Yield synthetic posteriors that spread each document across three domains."""
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 4000)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 4000)
    rows = list(zip(range(4000), tokens.tolist(), posteriors.tolist()))
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    ).cache()
    yield mixing.DomainPosteriors(posteriors_df, ["a", "b", "c"])
    posteriors_df.unpersist()


def domain_tokens(rates, column: str) -> np.ndarray:
    return sum(
        row[column] * row.n_tokens * np.array(row.posteriors) for row in rates.collect()
    )


def test_expected_and_sampled_token_counts_match_targets_within_tolerance(overlapping):
    mixture = mixing.fit_rates(
        overlapping, {"a": 0.3, "b": 0.4, "c": 0.3}, total_tokens=800_000
    )
    targets = [240_000, 320_000, 240_000]
    assert domain_tokens(mixture.rates, "rate") == pytest.approx(targets, rel=1e-3)
    assert domain_tokens(mixture.rates, "copies") == pytest.approx(targets, rel=0.05)
    assert mixture.rates.where(
        "rate < 0 OR rate > 4 OR abs(copies - rate) >= 1"
    ).isEmpty()


def test_infeasible_targets_clip_rates_to_max_rate(overlapping):
    mixture = mixing.fit_rates(
        overlapping, {"a": 1, "b": 1, "c": 1}, total_tokens=1e9, max_rate=2, max_steps=3
    )
    assert mixture.rates.where("rate != 2").isEmpty() and mixture.converged
    assert mixture.expected_tokens["c"] + mixture.shortfall_tokens[
        "c"
    ] == pytest.approx(1e9 / 3)


def test_fit_matches_projected_gradient_descent_and_reports_non_convergence(
    overlapping, caplog
):
    mixture = mixing.fit_rates(
        overlapping, {"a": 0.3, "b": 0.4, "c": 0.3}, total_tokens=800_000, max_steps=3
    )
    rows = overlapping.table.collect()
    tokens = np.array([row.n_tokens for row in rows])
    posteriors = np.array([row.posteriors for row in rows])
    rates = np.full(len(rows), 800_000 / tokens.sum())
    for _ in range(3):
        errors = (rates * tokens) @ posteriors - [240_000, 320_000, 240_000]
        rates = np.clip(rates - posteriors @ (errors / (tokens @ posteriors)), 0, 4)
    assert corpus.collect_by_id(mixture.rates, "rate") == pytest.approx(
        {row.doc_id: rate for row, rate in zip(rows, rates)}
    )
    assert not mixture.converged and "still moving after 3 steps" in caplog.text


def make_disjoint_memberships(
    spark, domain_sizes: dict[str, int]
) -> mixing.DomainPosteriors:
    doc_domains = [domain for domain, size in domain_sizes.items() for _ in range(size)]
    rows = [
        (doc_id, 100, [float(domain == doc_domain) for domain in domain_sizes])
        for doc_id, doc_domain in enumerate(doc_domains)
    ]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    return mixing.DomainPosteriors(posteriors_df, list(domain_sizes))


@pytest.mark.parametrize("n_poor", [0, 1, 10, 300])
@pytest.mark.parametrize("share, max_rate", [(1.0, 4.0), (2 / 3, 1.0)])
def test_mixture_size_is_independent_of_low_quality_fraction(
    spark, n_poor, share, max_rate
):
    posteriors = make_disjoint_memberships(
        spark, {"poor": n_poor, "en": 700 - n_poor, "de": 200, "fr": 100}
    )
    mixture = mixing.fit_rates(
        posteriors, {}, corpus_share=share, ceilings={"poor": 0.05}, max_rate=max_rate
    )
    token_shares = domain_tokens(mixture.rates, "rate") / (share * 100_000)
    assert (token_shares.sum(), token_shares[0]) == pytest.approx(
        (1, min(0.05, n_poor / 1000)), rel=1e-3
    )


def test_unspecified_domains_split_remaining_budget_and_missing_domains_are_ignored(
    overlapping,
):
    available_tokens = domain_tokens(
        overlapping.table.selectExpr("*", "1 AS once"), "once"
    )
    targets = mixing.fit_rates(
        overlapping, {"a": 0.25, "absent": 0.5}, total_tokens=1000, max_steps=0
    ).target_tokens
    assert targets["a"] == pytest.approx(500) and sum(
        targets.values()
    ) == pytest.approx(1000)
    assert targets["b"] / targets["c"] == pytest.approx(
        (available_tokens[1] / available_tokens[2]) ** 0.5
    )


@pytest.mark.parametrize("n_rare", [1, 4])
def test_rare_languages_do_not_reduce_mixture_size(spark, n_rare):
    def fit_and_check_tokens(domain_sizes: dict[str, int]) -> np.ndarray:
        posteriors = make_disjoint_memberships(spark, domain_sizes)
        mixture = mixing.fit_rates(
            posteriors, {}, corpus_share=2 / 3, ceilings={"poor": 0.05}, max_rate=1.0
        )
        tokens = domain_tokens(mixture.rates, "rate")
        assert tokens == pytest.approx(list(mixture.target_tokens.values()), rel=1e-3)
        return tokens

    baseline_sizes = {"poor": 100, "en": 550, "de": 200, "fr": 150}
    without_rare = fit_and_check_tokens(baseline_sizes)
    with_rare = fit_and_check_tokens(
        baseline_sizes | {f"rare{index}": 1 for index in range(n_rare)}
    )
    assert with_rare.sum() >= without_rare.sum() > 50_000
    assert with_rare[0] == pytest.approx(0.05 * with_rare.sum(), rel=1e-3)
    assert with_rare[4:] == pytest.approx(100, rel=1e-3)


def test_bilingual_text_splits_posterior_across_both_domains(spark):
    texts = {
        doc_id: corpus.generate_text(doc_id, 300, ("de", "en")[doc_id % 2])
        for doc_id in range(40)
    }
    texts |= {
        -1: f"{corpus.generate_text(50, 400, 'de')} {corpus.generate_text(51, 400, 'en')}",
        -2: None,
    }
    domain_labels = spark.range(20).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'de', 'en') AS domain"
    )
    posteriors = corpus.collect_by_id(
        mixing.predict_domains(
            corpus.make_documents_df(spark, texts), domain_labels
        ).table,
        "posteriors",
    )
    assert all(posteriors[doc_id][doc_id % 2] > 0.99 for doc_id in range(20, 40))
    assert 0.1 < posteriors[-1][0] < 0.9 and posteriors[-2] == pytest.approx([0.5, 0.5])


def test_held_out_domain_accuracy_on_sample_corpus(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    domain_labels = jobs.derive_domain_labels(docs, read_labels(spark, sample_dir))
    posteriors = mixing.predict_domains(docs, domain_labels.where("doc_id % 3 > 0"))
    held_out_rows = posteriors.table.join(
        domain_labels.where("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert (
        np.mean(
            [
                posteriors.domains[np.argmax(row.posteriors)] == row.domain
                for row in held_out_rows
            ]
        )
        > 0.9
    )


def test_sample_mixture_matches_corpus_size_with_five_percent_low_quality(
    spark, sample_dir
):
    tokens = domain_tokens(jobs.mixing_rates(spark, sample_dir), "rate")
    corpus_tokens = sum(
        len(corpus.WORD_PATTERN.findall(text))
        for text in corpus.read_texts(sample_dir).values()
    )
    assert (tokens.sum(), tokens[-1]) == pytest.approx(
        (corpus_tokens, corpus_tokens / 20), rel=1e-3
    )
