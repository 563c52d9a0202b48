"""Resample a corpus to target weights under probabilistic domain membership.

A document's sampling rate is its expected number of copies in the mixture. With ``t`` tokens and posterior ``p``
for a domain, it contributes ``rate * t * p`` expected tokens to that domain. Per-domain rates cannot meet targets
on these totals, since every document contributes to several domains. Instead, per-document rates are fitted by
least squares, using projected gradient descent from a uniform initialisation. Sources are treated as domains with
hard membership; their cardinality is unbounded, so their targets and gradients are kept in a DataFrame.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from acreline.llm.corpus import (
    document_key,
    replicate_rows,
    hint_shuffle_hash,
    unique_column_name,
)
from acreline.llm.domains import DomainModel
from acreline.operators.joins import lookup_join, skew_join
from acreline.sources.workspace import held, materialized, release_materialized

# Steps between rate checkpoints. In between, rates are recomputed by replaying the steps since the last checkpoint.
_CHECKPOINT_INTERVAL = 8
# Source table rows per task, and the broadcast limit. Each row also carries its updates for the pending steps.
_SOURCES_PER_TASK = 250_000
# Caps a source's relative error at this multiple of the tolerance, however small the source is.
_SMALL_SOURCE_TOLERANCE = 20
_MAX_LOGGED_MISSES = 20
_TOTALS_SCHEMA = "kind string, name string, expected_tokens double, target_tokens double, missed boolean"


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights and constraints for a mixture."""

    # Relative token weights of the model's domains. Unlisted domains have a target of zero. Domains absent from
    # the corpus are ignored; if no weight remains, the existing domain proportions are used as targets.
    domains: Mapping[str, float]
    # Token share per source, as a mapping or a DataFrame with one ``source, share`` row per source. Unlisted
    # sources, including null, share the remainder.
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    # Mixture size as a multiple of the corpus token count, and an optional cap on each document's sampling rate.
    size: float = 1.0
    max_rate: float = math.inf
    # Fitting stops when every total is within this fraction of all tokens of its target, or the loss plateaus.
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if min(self.size, self.max_rate, self.tolerance) <= 0:
            raise ValueError("size, max_rate and tolerance must be positive")
        shares = self.sources.values() if isinstance(self.sources, Mapping) else ()
        if any(weight < 0 for weight in (*self.domains.values(), *shares)):
            raise ValueError("target weights cannot be negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the resulting token totals.

    ``rates`` has one row per input row: ``doc`` (its id and text hash), ``source, n_tokens, posteriors, rate``
    and ``copies``. ``totals`` has ``expected_tokens``, ``target_tokens`` and a ``missed`` flag for each domain and
    source, keyed by ``kind`` and ``name``. Unlisted sources are aggregated into one row with a null name.
    """

    rates: DataFrame
    totals: DataFrame
    steps: int


class _ProjectedGradientDescent:
    """Projected gradient descent with momentum. A document's gradient is its memberships times the weighted residuals.

    Weighting each squared error by the inverse of its corpus token count bounds the curvature by 2 (1 for the
    domains and 1 for the sources), so a step size of 1/2 is always safe.
    """

    def __init__(
        self,
        scored_docs: DataFrame,
        domains: Sequence[str],
        targets: MixtureTargets,
        source_shares: DataFrame,
    ) -> None:
        self._targets = targets
        self._domains = range(len(domains))
        initial_rate = min(targets.size, targets.max_rate)
        self._stored = scored_docs.withColumns(
            {"rate": lit(float(initial_rate)), "before": lit(float(initial_rate))}
        )
        self._steps: list[tuple[float, np.ndarray]] = []

        source_count, listed_share = source_shares.agg(
            count("*"), zeroifnull(F.sum("share"))
        ).first()
        self._pool_tasks = 1 + source_count // _SOURCES_PER_TASK
        share = coalesce("share", lit(max(0.0, 1 - float(listed_share)))).alias("share")
        pool_totals = scored_docs.groupBy("pool", share).agg(
            *self._token_sums(lit(1.0))
        )
        with held(pool_totals.coalesce(self._pool_tasks)) as pools:
            nonempty_share = F.sum(when(col("total") > 0, col("share")))
            total_share, total_tokens, *domain_tokens = (
                value or 0.0
                for value in pools.agg(nonempty_share, *self._summed()).first()
            )
            self._budget = targets.size * total_tokens
            target_tokens = (
                col("share") / total_share * self._budget
                if total_share
                else col("total") * targets.size
            )
            self.pools = materialized(
                pools.select(
                    "pool",
                    zeroifnull(try_divide(lit(1.0), "total")).alias("weight"),
                    when(col("total") > 0, target_tokens)
                    .otherwise(0.0)
                    .alias("wanted"),
                    (col("total") * initial_rate).alias("earlier"),
                    *(
                        (col(name) * initial_rate).alias(name)
                        for name in self._total_names()
                    ),
                )
            )
        domain_tokens = np.array(domain_tokens)
        self._weights = np.divide(
            1.0,
            domain_tokens,
            out=np.zeros_like(domain_tokens),
            where=domain_tokens > 0,
        )
        self.wanted = self._budget * _normalize_weights(
            [targets.domains.get(domain, 0.0) for domain in domains], domain_tokens
        )
        self.totals = self._earlier = domain_tokens * initial_rate

    def run(self) -> int:
        """Iterate until all targets are met or the loss plateaus; return the step count. Momentum resets unless the loss falls."""
        losses, streak = [], 0
        while True:
            squared_error = F.sum(col("weight") * (col("total") - col("wanted")) ** 2)
            any_source_missed, source_loss, _, *totals = self.pools.agg(
                bool_or(self.source_missed()), squared_error, *self._summed()
            ).first()
            self._earlier, self.totals = self.totals, np.array(
                [total or 0.0 for total in totals]
            )
            losses.append(
                (source_loss or 0.0) + self._weights @ (self.totals - self.wanted) ** 2
            )
            if not (any_source_missed or self.domains_missed().any()) or _has_plateaued(
                losses, self._targets.tolerance
            ):
                return len(losses) - 1
            streak = streak + 1 if len(losses) > 1 and losses[-1] < losses[-2] else 0
            self._step(momentum=streak / (streak + 3))

    def rated(self) -> DataFrame:
        """Materialize the documents with their current ``rate``. Filtering on replayed rates would inline every step."""
        if self._steps:
            old_checkpoint = self._stored
            updated_docs = self._replayed(self.pools).select(*self._stored.columns)
            self._stored, self._steps = materialized(updated_docs), []
            release_materialized(old_checkpoint)
        return self._stored

    def source_missed(self) -> Column:
        """Return a predicate for the rows of ``pools`` whose token total is outside the tolerance."""
        max_error = self._targets.tolerance * least(
            lit(self._budget), _SMALL_SOURCE_TOLERANCE * col("wanted")
        )
        return F.abs(col("total") - col("wanted")) > max_error

    def domains_missed(self) -> np.ndarray:
        """Return a boolean mask of the domains whose token total is outside the tolerance."""
        return (
            np.abs(self.totals - self.wanted) > self._targets.tolerance * self._budget
        )

    def _step(self, momentum: float) -> None:
        def compute_update(weight, target, total, previous_total):
            return weight * (target - total - momentum * (total - previous_total)) / 2

        if len(self._steps) == _CHECKPOINT_INTERVAL:
            self.rated()
        *previous_update_cols, update_col = (
            f"pull_{step}" for step in range(len(self._steps) + 1)
        )
        source_update = compute_update(
            *map(col, ("weight", "wanted", "total", "earlier"))
        ).alias(update_col)
        pool_updates = self.pools.select(
            "pool",
            "weight",
            "wanted",
            expr("total AS earlier"),
            *previous_update_cols,
            source_update,
        )
        self._steps.append(
            (
                momentum,
                compute_update(self._weights, self.wanted, self.totals, self._earlier),
            )
        )
        pool_totals = (
            self._replayed(pool_updates)
            .groupBy(*pool_updates.columns)
            .agg(*self._token_sums(col("rate")))
        )
        old_pools, self.pools = self.pools, materialized(
            pool_totals.coalesce(self._pool_tasks)
        )
        release_materialized(old_pools)

    def _replayed(self, pools: DataFrame) -> DataFrame:
        checkpoint, rate = self._stored, col("rate")
        docs = (
            checkpoint.join(broadcast(pools), "pool")
            if self._pool_tasks == 1
            else skew_join(checkpoint, pools, "pool")
        )
        for step, (momentum, domain_updates) in enumerate(self._steps):
            gradient_step = col(f"pull_{step}") + sum(
                col("posteriors")[i] * update for i, update in enumerate(domain_updates)
            )
            unclipped_rate = rate + momentum * (rate - col("before")) + gradient_step
            clipped_rate = least(
                greatest(unclipped_rate, lit(0.0)), lit(self._targets.max_rate)
            )
            docs = docs.withColumns({"before": rate, "rate": clipped_rate})
        return docs

    def _total_names(self) -> list[str]:
        return ["total", *(f"in_domain_{i}" for i in self._domains)]

    def _token_sums(self, rate: Column) -> list[Column]:
        memberships = zip(
            self._total_names(),
            [lit(1.0), *(col("posteriors")[i] for i in self._domains)],
        )
        return [
            F.sum(col("n_tokens") * rate * membership).alias(name)
            for name, membership in memberships
        ]

    def _summed(self) -> list[Column]:
        return [F.sum(name) for name in self._total_names()]


def balance_source_shares(
    docs: DataFrame, max_growth: float = 10.0, source_col: str = "source"
) -> DataFrame:
    """Return ``source, share`` targets that balance any number of sources. The null source keeps its row share.

    To avoid oversampling tiny sources, each is capped at ``max_growth`` times its share of the rows.
    The uncapped sources split the remainder evenly (Chung et al., 2023).
    """
    if max_growth < 1:
        raise ValueError("max_growth must be 1 or more")
    row_count = docs.count()
    cap = max_growth * col("count")
    source_counts = materialized(
        docs.groupBy(col(source_col).cast("string").alias("source")).count().dropna()
    )
    quota, previous_quota = 0.0, -1.0
    while quota > previous_quota:
        remaining_rows = F.sum("count") - F.sum(when(cap < quota, cap).otherwise(0))
        previous_quota = quota
        quota = (
            source_counts.agg(
                try_divide(remaining_rows, count_if(cap >= quota))
            ).first()[0]
            or quota
        )
    return source_counts.select(
        "source", (least(cap, lit(quota)) / max(row_count, 1)).alias("share")
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` per document, and round it to ``copies`` using a seeded hash.

    Texts are read once, without truncation. Each step is then one pass over the materialized posteriors and
    collects only one total per domain to the driver. Infeasible targets are approximated as closely as the
    bounds allow, and the largest deviations are logged as warnings.

    Null or empty texts have no tokens and get rate 0. Documents with the same posteriors and source get the
    same rate. Duplicate rows each count, and rows with the same id and text are rounded identically; a null id is
    treated like any other id. Other columns are ignored, and empty input produces no rates.
    """
    spark = docs.sparkSession
    source_shares = targets.sources
    if isinstance(source_shares, Mapping):
        source_shares = spark.createDataFrame(
            zip(source_shares, map(float, source_shares.values())),
            "source string, share double",
        )
    source = col(source_col).cast("string").alias("source")
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), source, col(text_col).alias("text")
    )
    pool_key = struct(when(isnotnull("share"), col("source")).alias("name"))
    with_shares = lookup_join(
        model.with_posteriors(texts), source_shares, "source", "left"
    )
    scored_docs = materialized(with_shares.withColumn("pool", pool_key))
    optimizer = _ProjectedGradientDescent(
        scored_docs, model.domains, targets, source_shares
    )
    steps = optimizer.run()

    domain_totals = zip(
        model.domains,
        optimizer.totals.tolist(),
        optimizer.wanted.tolist(),
        optimizer.domains_missed().tolist(),
    )
    source_totals = optimizer.pools.select(
        lit("source"), "pool.name", "total", "wanted", optimizer.source_missed()
    )
    totals = (
        spark.createDataFrame(
            [("domain", *row) for row in domain_totals], _TOTALS_SCHEMA
        )
        .coalesce(1)
        .union(source_totals)
    )
    for missed_target in (
        totals.filter("missed")
        .orderBy(expr("-abs(expected_tokens - target_tokens)"))
        .take(_MAX_LOGGED_MISSES)
    ):
        logging.getLogger(__name__).warning(
            "%s %s gets %.0f tokens for a target of %.0f", *missed_target[:4]
        )

    posterior_map = map_from_arrays(
        lit(list(model.domains)).cast("array<string>"), "posteriors"
    ).alias("posteriors")
    rate = when(col("n_tokens") > 0, F.round("rate", 6)).otherwise(0.0).alias("rate")
    rates = optimizer.rated().select("doc", "source", "n_tokens", posterior_map, rate)
    return Mixture(rates.withColumn("copies", _sample_copy_count(seed)), totals, steps)


def resample(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row that ``mixture`` was fitted on by its copy count, preserving all columns.

    Adds the document's ``rate`` and a 1-based ``copy`` index. If either name collides with an input column,
    the input column is preserved and the new one gets a trailing underscore.
    """
    key_col = unique_column_name(docs, "mixed")
    sampling_col = unique_column_name(docs, "drawn")
    sampled = mixture.rates.filter("copies > 0").select(
        struct("doc", "source"), struct("rate", "copies")
    )
    join_key = struct(
        document_key(id_col, text_col).alias("doc"),
        col(source_col).cast("string").alias("source"),
    )
    joined = skew_join(
        docs.withColumn(key_col, join_key),
        hint_shuffle_hash(sampled.toDF(key_col, sampling_col).distinct()),
        key_col,
    )
    with_rates = joined.withColumn(
        unique_column_name(docs, "rate"), col(sampling_col)["rate"]
    )
    return replicate_rows(
        with_rates, col(sampling_col)["copies"], unique_column_name(docs, "copy")
    ).drop(key_col, sampling_col)


def _normalize_weights(weights: list[float], token_counts: np.ndarray) -> np.ndarray:
    """Normalize the weights of non-empty domains to sum to 1, falling back to token shares if all of them are zero."""
    masked_weights = np.array(weights) * (token_counts > 0)
    effective_weights = masked_weights if masked_weights.any() else token_counts
    return (
        effective_weights / effective_weights.sum()
        if effective_weights.any()
        else effective_weights
    )


def _has_plateaued(
    losses: list[float], min_improvement: float, patience: int = 5
) -> bool:
    return len(losses) > patience and min(losses[-patience:]) >= (
        1 - min_improvement
    ) ** patience * min(losses[:-patience])


def _sample_copy_count(seed: int) -> Column:
    uniform_sample = pmod(xxhash64("doc", lit(seed)), lit(1 << 32)) / (1 << 32)
    return floor(col("rate") + uniform_sample).cast("int")
