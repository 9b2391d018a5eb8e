"""Sample a corpus to match target domain weights when domain membership is probabilistic.

A naive Bayes classifier, fitted on a table of labelled documents, predicts domain posteriors for every document.
Projected gradient descent then fits a sampling rate per document so that each domain's expected token count
matches its target.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.llm.documents import (
    validate_passthrough_columns,
    count_rows_per_class,
    deduplicate_by_key,
    sample_per_class,
    select_document_texts,
    deterministic_uniform,
    split_words,
)
from studydays.llm.scratch import Scratch, save

UNKNOWN_DOMAIN = "unknown"

_STEPS_PER_CHECKPOINT = 8
_SMOOTHING = 0.1
_RESERVED_COLUMNS = (
    "doc_id text domain word bucket n_tokens logits odds posteriors rate copies".split()
)
# The fit has stalled once a step changes no domain's token count by more than this fraction of the tolerance.
_STALL_THRESHOLD = 0.1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainPosteriors:
    """``table`` has ``doc_id``, ``n_tokens`` and ``posteriors``, an array in the order of ``domains``."""

    table: DataFrame
    domains: Sequence[str]


@dataclass(frozen=True)
class Mixture:
    """The result of ``fit_rates``.

    Attributes:
        rates: Each document's posteriors, sampling ``rate`` and sampled number of ``copies``.
        target_tokens: Token target per domain, after redistributing shortfalls.
        expected_tokens: Expected tokens per domain at the fitted rates.
        shortfall_tokens: Tokens by which each domain's requested share exceeds what it can supply.
        converged: False if the fit was still improving after ``steps`` iterations.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    shortfall_tokens: dict[str, float]
    steps: int
    converged: bool


def predict_domains(
    docs: DataFrame,
    labelled: DataFrame,
    max_examples: int = 2000,
    n_buckets: int = 1 << 16,
    max_effective_words: int = 4,
    keep: Sequence[str] = (),
) -> DomainPosteriors:
    """Predict domain posteriors from the hashed words of each full text. Each word counts as one token.

    ``labelled`` has ``doc_id`` and ``domain``; training uses at most ``max_examples`` documents per domain.
    Words are not independent, so a text's log-likelihood is scaled to at most ``max_effective_words`` average
    words to avoid overconfident posteriors. A null or empty text has no tokens and gets the prior. Without usable
    labels, the only domain is ``unknown``. Duplicate and null ids, extra columns and empty tables follow the package
    conventions. Columns in ``keep`` are passed through to the rates; reserved column names are rejected.
    """
    validate_passthrough_columns(keep, *_RESERVED_COLUMNS)
    texts = select_document_texts(docs, *keep)
    doc_columns = ["doc_id", *keep]
    with Scratch(docs.sparkSession) as scratch:
        labels = labelled.select("doc_id", F.col("domain").cast("string")).dropna()
        labels = (
            labels.join(texts, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("domain").alias("domain"))
        )
        labels = scratch.save(labels, "domains")
        sizes = count_rows_per_class(labels, "domain")
        if not sizes:
            n_tokens = F.size(split_words("text")).cast("long").alias("n_tokens")
            default_posteriors = texts.select(
                *doc_columns, n_tokens, F.array(F.lit(1.0)).alias("posteriors")
            )
            return DomainPosteriors(
                save(default_posteriors, "posteriors"), [UNKNOWN_DOMAIN]
            )

        examples = texts.join(
            F.broadcast(sample_per_class(labels, "domain", sizes, max_examples)),
            "doc_id",
        )
        domain_counts = F.array(
            *(F.count_if(F.col("domain") == domain) for domain in sizes)
        )
        counts = (
            _explode_hashed_words(examples, ["domain"], n_buckets)
            .dropna()
            .groupBy("bucket")
            .agg(domain_counts.alias("counts"))
        )
        model = _log_likelihoods(
            scratch.save(counts.repartition(1), "word-counts"), len(sizes), n_buckets
        )

        sums = [
            F.coalesce(F.sum(column), F.lit(0.0)).alias(column)
            for column in model.columns[1:]
        ]
        scored = _explode_hashed_words(texts, doc_columns, n_buckets).join(
            F.broadcast(model), "bucket", "left"
        )
        scored = scored.groupBy(*doc_columns).agg(
            F.count("bucket").alias("n_tokens"), *sums
        )
        damping = max_effective_words / F.greatest(
            "n_tokens", F.lit(max_effective_words)
        )
        logits = [
            math.log(size) + damping * F.col(column)
            for size, column in zip(sizes.values(), model.columns[1:])
        ]
        posteriors = _softmax(
            scored.withColumn("logits", F.array(*logits)), [*doc_columns, "n_tokens"]
        )
        return DomainPosteriors(save(posteriors, "posteriors"), list(sizes))


def fit_rates(
    domain_posteriors: DomainPosteriors,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    corpus_share: float = 1.0,
    ceilings: Mapping[str, float] | None = None,
    max_rate: float = 4.0,
    temperature: float = 2.0,
    tolerance: float = 1e-3,
    max_steps: int = 64,
    seed: int = 0,
) -> Mixture:
    """Fit a ``rate`` in [0, ``max_rate``] per document by least squares, and sample its number of ``copies``.

    The token budget is ``total_tokens`` if given, otherwise ``corpus_share`` of the corpus, regardless of domain
    sizes. ``weights`` are shares of that budget. A domain in ``ceilings`` gets the smaller of its ceiling and its
    corpus share. The other domains split the remaining share in proportion to tokens ** (1 / ``temperature``).
    Each target is capped at what the domain can supply, and the excess goes to domains without a ceiling.

    Fitting stops when every domain is within ``tolerance`` of its target, or when it stalls because overlapping
    domains make the targets infeasible. If ``max_steps`` is reached first, a warning is logged and ``converged``
    is False.

    Each step runs one aggregation over all documents and collects only the domain totals. Identical texts get
    the same rate, but their copy counts are sampled independently.
    """
    ceilings = ceilings or {}
    if max_rate <= 0 or min([corpus_share, *weights.values(), *ceilings.values()]) < 0:
        raise ValueError("Shares must not be negative, and max_rate must be positive.")
    table = domain_posteriors.table
    domains = domain_posteriors.domains
    posteriors = [F.col("posteriors")[index] for index in range(len(domains))]

    def sum_domain_tokens(df: DataFrame, rate: Column) -> list[float]:
        weighted = df.select("posteriors", (rate * F.col("n_tokens")).alias("tokens"))
        return [
            total or 0.0
            for total in weighted.agg(
                *(F.sum(F.col("tokens") * p) for p in posteriors)
            ).first()
        ]

    available = sum_domain_tokens(table, F.lit(1.0))
    total_tokens = (
        corpus_share * sum(available) if total_tokens is None else total_tokens
    )
    domain_tokens = dict(zip(domains, available))
    capped = {
        name: min(ceilings[name], domain_tokens[name] / (sum(available) or 1))
        for name in domains
        if name in ceilings
    }
    shares = _target_shares(domain_tokens, {**weights, **capped}, temperature)
    limits = [
        total_tokens * (share if name in capped else 1)
        for name, share in zip(domains, shares)
    ]
    targets = _cap_and_redistribute_targets(
        total_tokens,
        shares,
        [min(max_rate * n, limit) for n, limit in zip(available, limits)],
    )
    shortfalls = [
        max(0.0, share * total_tokens - max_rate * tokens)
        for share, tokens in zip(shares, available)
    ]

    def all_close(
        left: Sequence[float], right: Sequence[float], rel_tol: float
    ) -> bool:
        return all(
            abs(a - b) <= rel_tol * (target or total_tokens)
            for a, b, target in zip(left, right, targets)
        )

    expected = [math.inf] * len(domains)
    rate = F.lit(
        min(float(max_rate), total_tokens / sum(available) if any(available) else 1.0)
    )
    with Scratch(table.sparkSession) as scratch:
        for step in range(max_steps + 1):
            previous, expected = expected, sum_domain_tokens(table, rate)
            converged = all_close(expected, targets, tolerance) or all_close(
                expected, previous, _STALL_THRESHOLD * tolerance
            )
            if converged or step == max_steps:
                break
            errors = [estimate - target for estimate, target in zip(expected, targets)]
            # With each squared error divided by the domain's available tokens and rates measured per token, the
            # curvature is at most 1, so a step size of 1 never overshoots.
            gradient = sum(
                p * (error / tokens)
                for p, error, tokens in zip(posteriors, errors, available)
                if tokens
            )
            rate = F.least(
                F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate))
            )
            if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
                previous_table, table = table, scratch.save(
                    table.withColumn("rate", rate), "rates"
                )
                rate = F.col("rate")
                scratch.release(previous_table)
        fitted = save(table.withColumn("rate", rate), "rates")
    if not converged:
        _log.warning(
            "The rates of the mix were still moving after %d steps.", max_steps
        )

    domain_names = F.array(*map(F.lit, domains))
    top_domain = F.element_at(
        domain_names,
        F.array_position("posteriors", F.array_max("posteriors")).cast("int"),
    )
    copies = F.floor(F.col("rate") + deterministic_uniform(seed))
    passthrough_columns = [
        name for name in domain_posteriors.table.columns if name != "posteriors"
    ]
    rates = fitted.select(
        *passthrough_columns,
        top_domain.alias("domain"),
        "posteriors",
        "rate",
        copies.alias("copies"),
    )
    return Mixture(
        rates,
        *(dict(zip(domains, values)) for values in (targets, expected, shortfalls)),
        step,
        converged,
    )


def sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled copy of each document, with a zero-based ``copy`` index.

    Texts are returned unchanged, including null and empty ones. Documents without a rate are dropped. Duplicate and
    null ids, extra columns and empty tables follow the package conventions.
    """
    sampled = mixture.rates.where(F.col("copies") > 0)
    copies = sampled.select(
        "doc_id", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    return deduplicate_by_key(docs).join(copies, "doc_id")


def _explode_hashed_words(
    texts: DataFrame, passthrough_columns: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return one row per word with its hash ``bucket``. A text without words gets one row with a null ``bucket``."""
    words = texts.select(
        *passthrough_columns, F.explode_outer(split_words("text")).alias("word")
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(n_buckets))
    )
    return words.select(*passthrough_columns, bucket.alias("bucket"))


def _log_likelihoods(counts: DataFrame, n_domains: int, n_buckets: int) -> DataFrame:
    """Return smoothed log-likelihoods, with at most ``n_buckets`` rows and one column per domain."""
    columns = [F.col("counts")[index] for index in range(n_domains)]
    totals = counts.agg(*map(F.sum, columns)).first()
    smoothed = [
        (count + _SMOOTHING) / ((total or 0) + _SMOOTHING * n_buckets)
        for count, total in zip(columns, totals)
    ]
    return counts.select(
        "bucket",
        *(F.log(prob).alias(f"domain_{index}") for index, prob in enumerate(smoothed)),
    )


def _softmax(scored: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    odds = scored.withColumn(
        "odds",
        F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return odds.select(
        *passthrough_columns,
        F.transform("odds", lambda x: x / total).alias("posteriors"),
    )


def _target_shares(
    domain_tokens: Mapping[str, float], weights: Mapping[str, float], temperature: float
) -> list[float]:
    tempered = {
        name: tokens ** (1 / temperature)
        for name, tokens in domain_tokens.items()
        if name not in weights
    }
    scale = max(0.0, 1 - sum(weights.values())) / (sum(tempered.values()) or 1)
    all_weights = {**weights, **{name: scale * size for name, size in tempered.items()}}
    shares = [
        all_weights[name] if tokens else 0.0 for name, tokens in domain_tokens.items()
    ]
    return [share / (sum(shares) or 1) for share in shares]


def _cap_and_redistribute_targets(
    total: float, shares: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by share, redistributing any excess over a cap, in ascending cap-to-share order."""
    targets = [0.0] * len(shares)
    order = sorted(
        (index for index, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    )
    for position, index in enumerate(order):
        tokens_per_share = (total - sum(targets)) / sum(
            shares[i] for i in order[position:]
        )
        targets[index] = min(caps[index], tokens_per_share * shares[index])
    return targets
