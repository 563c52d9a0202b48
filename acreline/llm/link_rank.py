"""Host trust and distrust scores, computed with personalised PageRank over the host link graph.

Trust propagates along links from trusted seeds, since good sites rarely link to spam (Gyöngyi et al., 2004).
Distrust propagates backwards from blocked seeds, since sites that link to spam are suspect (Krishnan and Raj, 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from acreline.functions.text import lookup
from acreline.operators.joins import skew_join
from acreline.sources.workspace import materialized, release_materialized

DAMPING = 0.85
TOLERANCE = 1e-3

# Scores are materialized and checked for convergence after this many iterations.
_STEPS_PER_PASS = 6


def compute_trust_scores(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, trust, distrust`` for hosts reachable from a seed. Each score sums to 1, or 0 without seeds.

    ``edges_df`` has ``source, target, weight``; ``seeds_df`` has ``host`` and the weights ``trust, distrust``.
    Weights of duplicate rows are summed. Null hosts and null or non-positive weights are ignored.
    """
    forward_edges_df = edges_df.select(
        lit("trust").alias("walk"), "source", "target", "weight"
    )
    reverse_edges_df = edges_df.select(lit("distrust"), "target", "source", "weight")
    restarts_df = seeds_df.unpivot(
        "host", ["trust", "distrust"], "walk", "weight"
    ).withColumnRenamed("host", "node")
    ranks_df = personalised_pagerank(
        forward_edges_df.union(reverse_edges_df), restarts_df, damping, tolerance
    )
    score_aggs = (
        F.sum(when(col("walk") == walk, col("score"))).alias(walk)
        for walk in ("trust", "distrust")
    )
    return ranks_df.groupBy(col("node").alias("host")).agg(*score_aggs).fillna(0.0)


def personalised_pagerank(
    edges_df: DataFrame,
    restarts_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute personalised PageRank for several independent random walks at once, returning ``walk, node, score``.

    ``edges_df`` has ``walk, source, target, weight`` and ``restarts_df`` has ``walk, node, weight``. A walk follows
    an edge with probability ``damping`` and restarts otherwise, or at a dangling node. Iteration stops once all
    remaining steps combined could add at most ``tolerance`` to the total score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    transitions_df = materialized(
        _normalize_weights(
            edges_df.withColumnRenamed("source", "node"), ["walk", "node"], "target"
        )
    )
    initial_visits_df = materialized(
        _normalize_weights(restarts_df, ["walk"], "node").withColumnRenamed(
            "share", "visits"
        )
    )

    # Each pass adds at most this fraction of the previous pass's increase.
    decay = damping**_STEPS_PER_PASS
    visits_df, totals, converged = initial_visits_df.select("*"), {}, False
    while not converged:
        previous_df = visits_df
        visits_df = materialized(
            _propagate_visits(visits_df, initial_visits_df, transitions_df, damping)
        )
        release_materialized(previous_df)
        previous_totals, totals = totals, dict(
            visits_df.groupBy("walk").agg(F.sum("visits")).collect()
        )
        relative_deltas = (
            1 - previous_totals.get(walk, 1.0) / total for walk, total in totals.items()
        )
        converged = all(
            delta * decay / (1 - decay) <= tolerance for delta in relative_deltas
        )
    release_materialized(transitions_df, initial_visits_df)

    # Restarting at dangling nodes would scale all visits uniformly, so normalizing by the total is equivalent.
    return visits_df.select(
        "walk", "node", (col("visits") / lookup("walk", totals)).alias("score")
    )


def compute_exposure(
    edges_df: DataFrame,
    hosts_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, exposure``: the probability that a random walk from a host reaches a seed via ``hosts_df`` only.

    This is the fraction of a host's links that lead directly or indirectly to seeds, damped at each step. Unlike
    distrust, it is independent of how many other hosts link to the same seed. ``hosts_df`` and ``seeds_df`` must be
    disjoint and unique on ``host``. Seeds have exposure 1, and hosts that reach no seed are omitted.
    """
    outgoing_df = skew_join(
        edges_df, hosts_df.select(col("host").alias("source")), "source", "left_semi"
    )
    reverse_edges_df = _normalize_weights(outgoing_df, ["source"], "target").select(
        lit("exposure"), "target", "source", "share"
    )
    transitions_df = materialized(
        reverse_edges_df.toDF("walk", "node", "target", "share")
    )
    initial_visits_df = materialized(
        seeds_df.select(lit("exposure"), "host", lit(1.0)).toDF(
            "walk", "node", "visits"
        )
    )

    decay = damping**_STEPS_PER_PASS
    exposure_df = initial_visits_df.select("*")
    converged = False
    while not converged:
        previous_df = exposure_df
        exposure_df = materialized(
            _propagate_visits(exposure_df, initial_visits_df, transitions_df, damping)
        )
        signed_visits_df = exposure_df.union(
            previous_df.withColumn("visits", -col("visits"))
        )
        max_delta = (
            signed_visits_df.groupBy("node")
            .agg(F.sum("visits").alias("gain"))
            .agg(F.max("gain"))
            .first()[0]
            or 0.0
        )
        release_materialized(previous_df)
        converged = max_delta * decay / (1 - decay) <= tolerance
    release_materialized(transitions_df, initial_visits_df)
    return exposure_df.select("node", "visits").toDF("host", "exposure")


def _normalize_weights(
    df: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Return each member's fraction of its group's total weight as ``share``."""
    weights_df = df.dropna(subset=[*group_cols, member_col]).filter("weight > 0")
    weights_df = weights_df.groupBy(*group_cols, member_col).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    totals_df = weights_df.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    return skew_join(weights_df, totals_df, group_cols).select(
        *group_cols, member_col, expr("weight / total AS share")
    )


def _propagate_visits(
    visits_df: DataFrame,
    initial_visits_df: DataFrame,
    transitions_df: DataFrame,
    damping: float,
) -> DataFrame:
    """Advance the expected visit counts by ``_STEPS_PER_PASS`` steps. Contributions are pre-aggregated map-side."""
    for _ in range(_STEPS_PER_PASS):
        outgoing_df = skew_join(transitions_df, visits_df, ["walk", "node"])
        contributions_df = outgoing_df.select(
            "walk", "target", damping * col("visits") * col("share")
        )
        visits_df = (
            initial_visits_df.union(contributions_df)
            .groupBy("walk", "node")
            .agg(F.sum("visits").alias("visits"))
        )
    return visits_df
