"""Estimate the probability that each document belongs to each domain.

The model is naive Bayes over all words in the labelled texts, stored as a Spark table. A word counts as evidence
against every domain where its frequency is below its maximum across domains. Naive Bayes is overconfident, especially
for rare words, so the evidence is bucketed into confidence bands, and a logistic regression calibrates the weight of
each band using leave-one-out counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log2,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from acreline.llm.corpus import prevent_inlining, replicate_rows, sanitize_utf8
from acreline.llm.fitting import sample_training_data
from acreline.operators.joins import lookup_join, skew_join
from acreline.sources.workspace import held, materialized

SAMPLE_BYTES = 24_000_000

# Band n holds evidence of about 2^n standard errors. The last band also holds anything stronger.
_BANDS = 5
_PRIOR_COUNT = 0.5
_RIDGE = 0.01
_INTERCEPT_RIDGE = 1e-6
_LOSS_TOLERANCE = 1e-9
# The sample does not grow with the corpus, so its partition count comes from its size, not the session setting.
_SAMPLE_BYTES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class DomainModel:
    """Model from :func:`fit_domain_model`. ``weights`` has one row per hashed ``word`` and one column per domain."""

    domains: Sequence[str]
    weights: DataFrame | None = None
    intercepts: Sequence[float] = ()

    def with_posteriors(self, texts_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` (whitespace-delimited token count) and ``posteriors`` (one per domain).

        Every distinct word contributes, regardless of text length. Null or empty texts have no tokens and are scored
        from the intercepts alone. With a single domain, all posteriors are 1.
        """
        passthrough_cols = [name for name in texts_df.columns if name != "text"]
        tokenized_df = texts_df.select(
            struct(*passthrough_cols).alias("row"),
            xxhash64("text").alias("version"),
            _tokenize(),
        )
        tokenized_df = tokenized_df.withColumn("n_tokens", size("tokens").cast("long"))
        if self.weights is None:
            constant_posteriors = lit([1.0] * len(self.domains)).cast("array<double>")
            return tokenized_df.select(
                "row.*", "n_tokens", constant_posteriors.alias("posteriors")
            )

        words_df = tokenized_df.select(
            "row",
            "version",
            "n_tokens",
            posexplode_outer(_distinct_token_hashes()).alias("place", "word"),
        )
        # Duplicate rows share a group. Count them by position 0 (null if empty), which each row has exactly once.
        num_copies = count_if(zeroifnull("place") == 0)
        logits = (
            zeroifnull(F.sum(f"weight_{n}")) / num_copies + intercept
            for n, intercept in enumerate(self.intercepts)
        )
        scored_df = (
            lookup_join(words_df, self.weights, "word", "left")
            .groupBy("row", "version", "n_tokens")
            .agg(
                num_copies.alias("copies"),
                array(*(F.round(logit, 6) for logit in logits)).alias("logits"),
            )
            .withColumn(
                "odds",
                transform("logits", lambda logit: exp(logit - array_max("logits"))),
            )
        )
        posteriors = transform(
            "odds",
            lambda odds: odds / aggregate("odds", lit(0.0), lambda acc, x: acc + x),
        )
        replicated_df = replicate_rows(scored_df, col("copies"), "copy")
        return replicated_df.select("row.*", "n_tokens", posteriors.alias("posteriors"))


def fit_domain_model(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainModel:
    """Fit a model on rows with a domain label and at least one word. Without such rows, the model has no domains.

    Training uses a sample of ``sample_bytes`` of complete, distinct texts, stratified equally by domain and
    reweighted to each domain's share of all labelled rows to keep the posteriors calibrated. Every word
    in the sample gets a weight.
    """
    training_df = labelled_df.select(
        col(domain_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    sample_df, row_counts = sample_training_data(
        training_df.filter(col("text").rlike(r"\S")), sample_bytes
    )
    domains = list(row_counts)
    if len(domains) < 2:
        return DomainModel(domains)
    labels = range(len(domains))
    label_index = (array_position(lit(domains), col("label")) - 1).alias("label")
    examples_df = sample_df.select(
        label_index, xxhash64("text").alias("example"), _tokenize()
    )
    num_partitions = 1 + sample_bytes // _SAMPLE_BYTES_PER_TASK
    words_df = examples_df.select(
        "label", "example", posexplode(_distinct_token_hashes()).alias("place", "word")
    )
    with held(words_df.coalesce(num_partitions)) as occurrences_df:
        label_stats_df = occurrences_df.groupBy("label").agg(
            count("*"), count_if(col("place") == 0)
        )
        label_stats = sorted(label_stats_df.coalesce(1).collect())
        exposures = [
            word_count * len(label_stats) / sum(row[1] for row in label_stats)
            for _, word_count, _ in label_stats
        ]
        class_weights = [
            row_counts[domain] / num_sampled
            for domain, (_, _, num_sampled) in zip(domains, label_stats)
        ]
        count_exprs = (count_if(col("label") == n).alias(f"count_{n}") for n in labels)
        with held(
            occurrences_df.groupBy("word").agg(*count_exprs).coalesce(num_partitions)
        ) as counts_df:
            band_weights, intercepts = _fit_calibration(
                skew_join(occurrences_df, counts_df, "word").coalesce(num_partitions),
                exposures,
                class_weights,
            )
            weight_exprs = (
                sum(
                    lit(band_weights[target][n])[col(f"band_{n}")] * col(f"against_{n}")
                    for n in labels
                )
                for target in labels
            )
            weights_df = _with_log_ratios(counts_df, exposures).select(
                "word", *(weight.cast("float") for weight in weight_exprs)
            )
            return DomainModel(
                domains,
                materialized(weights_df.toDF("word", *(f"weight_{n}" for n in labels))),
                intercepts,
            )


def _tokenize() -> Column:
    return prevent_inlining(
        regexp_extract_all(sanitize_utf8("text"), lit(r"\S+"), 0)
    ).alias("tokens")


def _distinct_token_hashes() -> Column:
    return array_distinct(transform("tokens", lambda token: xxhash64(token)))


def _with_log_ratios(counts_df: DataFrame, exposures: Sequence[float]) -> DataFrame:
    """Add each word's log-ratio ``against`` each domain and the corresponding confidence ``band``."""
    rates = [
        col(f"count_{n}") / exposure + _PRIOR_COUNT
        for n, exposure in enumerate(exposures)
    ]
    max_rate, evidence_cols = col("top"), {}
    for n, rate in enumerate(rates):
        z_score = (max_rate - rate) / sqrt(max_rate + rate)
        evidence_cols[f"against_{n}"] = log(max_rate / rate)
        evidence_cols[f"band_{n}"] = least(
            log2(1 + z_score).cast("int"), lit(_BANDS - 1)
        )
    return counts_df.withColumn("top", greatest(*rates)).withColumns(evidence_cols)


def _fit_calibration(
    occurrences_df: DataFrame,
    exposures: Sequence[float],
    class_weights: Sequence[float],
) -> tuple[list, list[float]]:
    """Fit the band weights, indexed as [target domain][against domain][band], and each domain's intercept."""
    labels = range(len(exposures))
    leave_one_out_df = occurrences_df.withColumns(
        {f"count_{n}": expr(f"count_{n} - int(label = {n})") for n in labels}
    )
    band_sums = (
        expr(f"sum(if(band_{n} = {band}, against_{n}, 0))")
        for n in labels
        for band in range(_BANDS)
    )
    examples_df = (
        _with_log_ratios(leave_one_out_df, exposures)
        .groupBy("label", "example")
        .agg(*band_sums)
    )
    # Only one narrow row per sampled text is collected to the driver.
    targets, example_ids, *features = (
        column.to_numpy() for column in examples_df.coalesce(1).toArrow().columns
    )
    order = np.lexsort((example_ids, targets))
    design_matrix = np.column_stack([*features, np.ones(len(order))])[order]
    coefficients = _fit_softmax_regression(
        design_matrix,
        np.eye(len(labels))[targets[order]],
        np.array(class_weights)[targets[order]],
    )
    return (
        coefficients[:, :-1].reshape(len(labels), len(labels), _BANDS).tolist(),
        coefficients[:, -1].tolist(),
    )


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit [class, feature] coefficients by minimizing L2-regularized weighted log loss with Newton's method.

    The last feature must be the constant 1, for the intercept.
    """
    sample_weights, classes = sample_weights[:, None] / sample_weights.sum(), range(
        targets.shape[1]
    )
    ridge = np.tile(
        [*[_RIDGE] * (features.shape[1] - 1), _INTERCEPT_RIDGE], (len(classes), 1)
    )

    def compute_loss_and_probs(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return (ridge * params**2).sum() / 2 - (
            sample_weights * targets * log_probs
        ).sum(), np.exp(log_probs)

    coefficients = np.zeros_like(ridge)
    while True:
        loss, probs = compute_loss_and_probs(coefficients)
        gradient = (
            sample_weights * (probs - targets)
        ).T @ features + ridge * coefficients
        covariances = (
            sample_weights * probs[:, [a]] * (np.equal(classes, a) - probs)
            for a in classes
        )
        hessian = np.block(
            [
                [features.T @ (features * covariance[:, [b]]) for b in classes]
                for covariance in covariances
            ]
        )
        step = np.linalg.solve(
            hessian + np.diag(ridge.ravel()), gradient.ravel()
        ).reshape(coefficients.shape)
        if (gradient * step).sum() < _LOSS_TOLERANCE:
            return coefficients
        while compute_loss_and_probs(coefficients - step)[0] > loss:
            step /= 2
        coefficients -= step
