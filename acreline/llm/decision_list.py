"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the remaining third. Covered
examples are removed and the next rule is learned from the rest. Every step is a Spark aggregation over all remaining
examples. Only per-feature histograms, binned to two significant digits, are collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    map_from_arrays,
    pmod,
    signum,
    xxhash64,
)

from acreline.functions.choices import first_match
from acreline.sources.workspace import held

_PRUNING_SPLIT_MODULUS = 3


class Condition(NamedTuple):
    """``feature >= threshold`` if ``at_least``, otherwise ``feature < threshold``. Nulls satisfy neither."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"

    def holds(self, features: Column) -> Column:
        """Return whether the feature struct satisfies the condition. The result is never null."""
        value = features[self.feature]
        return (
            value >= self.threshold if self.at_least else value < self.threshold
        ).eqNullSafe(True)


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the positive and negative examples it is the first rule to cover."""

    conditions: tuple[Condition, ...]
    positives: int = 0
    negatives: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def fires(self, features: Column) -> Column:
        """Return whether the feature struct satisfies all conditions."""
        return reduce(
            operator.and_,
            (condition.holds(features) for condition in self.conditions),
            lit(True),
        )


@dataclass(frozen=True)
class DecisionList:
    """Rules that identify positive rows, in evaluation order. Each rule prints as a SQL predicate."""

    rules: tuple[Rule, ...] = ()

    def first_rule(self, features: Column) -> Column:
        """Build a ``CASE`` expression returning the text of the first rule that matches the feature struct, or null."""
        return first_match(
            (rule.fires(features), str(rule)) for rule in self.rules
        ).cast("string")


class _Split(NamedTuple):
    """A candidate condition, its covered example counts, and the relative width of the gap around its threshold."""

    condition: Condition
    positives: int
    negatives: int
    margin: float


def learn_decision_list(
    examples_df: DataFrame, features: Column, is_positive: Column
) -> DecisionList:
    """Learn rules that predict ``is_positive`` from a struct of finite numeric ``features``.

    Training stops when no condition's information gain exceeds its description length, or a rule is wrong more
    often than right. Rows with a null label are ignored, and no rules are learned unless both classes are present.
    Duplicate rows each count but always fall on the same side of the pruning split. Row order has no effect.
    """
    labelled_df = examples_df.select(
        features.alias("features"), is_positive.alias("positive")
    ).dropna(subset="positive")
    rules: list[Rule] = []
    with held(labelled_df) as uncovered_df:
        while True:
            in_pruning_set = (
                pmod(xxhash64("features", lit(len(rules))), lit(_PRUNING_SPLIT_MODULUS))
                == 0
            )
            conditions = _grow_rule(uncovered_df.filter(~in_pruning_set))
            if not conditions or not (
                rule := _prune_rule(conditions, uncovered_df, in_pruning_set)
            ):
                return DecisionList(tuple(rules))
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~rule.fires(col("features")))


def _grow_rule(examples_df: DataFrame) -> list[Condition]:
    """Greedily add conditions by information gain until no negatives are covered, breaking ties by widest margin."""
    conditions: list[Condition] = []
    while True:
        histograms = _compute_histograms(
            examples_df.filter(Rule(tuple(conditions)).fires(col("features")))
        )
        if not (
            splits := [
                split
                for bins in histograms
                for split in _candidate_splits(bins)
                if split.positives
            ]
        ):
            return conditions
        precision = sum(bin_row.positives for bin_row in histograms[0]) / sum(
            bin_row.rows for bin_row in histograms[0]
        )

        def information_gain(split: _Split) -> float:
            return split.positives * math.log2(
                split.positives / (split.positives + split.negatives) / precision
            )

        best_split = max(
            splits, key=lambda split: (information_gain(split), split.margin)
        )
        # Adjacent thresholds are nearly redundant, so the description length penalty is halved.
        if information_gain(best_split) <= math.log2(len(splits)) / 2:
            return conditions
        conditions.append(best_split.condition)
        if not best_split.negatives:
            return conditions


def _compute_histograms(examples_df: DataFrame) -> list[list[Row]]:
    """Return each feature's bins in ascending order, with ``rows``, ``positives``, ``least`` and ``greatest``."""
    feature_names = examples_df.schema["features"].dataType.names
    feature_map = map_from_arrays(
        lit(feature_names),
        array(*(col("features")[name].cast("double") for name in feature_names)),
    )
    exponent = floor(log10(F.abs("value")))
    bins_df = (
        examples_df.select("positive", explode(feature_map).alias("feature", "value"))
        .groupBy(
            "feature",
            signum("value"),
            exponent,
            floor(col("value") / F.pow(lit(10.0), exponent - 1)),
        )
        .agg(
            count("*").alias("rows"),
            count_if("positive").alias("positives"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    sorted_bins = sorted(
        bins_df.collect(),
        key=lambda bin_row: (feature_names.index(bin_row.feature), bin_row.least or 0),
    )
    return [
        list(group) for _, group in groupby(sorted_bins, operator.attrgetter("feature"))
    ]


def _candidate_splits(bins: Sequence[Row]) -> Iterator[_Split]:
    """Yield the ``<`` and ``>=`` splits between each pair of adjacent bins of one feature."""
    bins = [bin_row for bin_row in bins if bin_row.least is not None]
    cum_positives = list(accumulate(bin_row.positives for bin_row in bins))
    cum_negatives = list(
        accumulate(bin_row.rows - bin_row.positives for bin_row in bins)
    )
    for lower, upper, positives_below, negatives_below in zip(
        bins, bins[1:], cum_positives, cum_negatives
    ):
        low, high = lower.greatest, upper.least
        threshold = _round_number_between(low, high)
        margin = (high - low) / (abs(high) + abs(low))
        yield _Split(
            Condition(lower.feature, False, threshold),
            positives_below,
            negatives_below,
            margin,
        )
        counts_above = (
            cum_positives[-1] - positives_below,
            cum_negatives[-1] - negatives_below,
        )
        yield _Split(Condition(lower.feature, True, threshold), *counts_above, margin)


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest digits in the middle half of the interval, for readability and margin."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            number
            for number in candidates
            if abs(number - midpoint) <= tolerance and low < number
        ),
        high,
    )


def _prune_rule(
    conditions: Sequence[Condition], examples_df: DataFrame, in_pruning_set: Column
) -> Rule | None:
    """Return the rule prefix that scores best on the pruning set, or ``None`` if its precision is too low."""
    satisfied = array(
        *(condition.holds(col("features")) for condition in conditions), lit(False)
    )
    matched_length = array_position(satisfied, False) - 1
    counts = (
        examples_df.groupBy(
            matched_length.alias("reach"), in_pruning_set.alias("pruning"), "positive"
        )
        .count()
        .collect()
    )

    def count_covered(length: int, pruning_flags: tuple[bool, ...]) -> tuple[int, int]:
        covered = [
            row
            for row in counts
            if row.reach >= length and row.pruning in pruning_flags
        ]
        return tuple(
            sum(row["count"] for row in covered if row.positive == label)
            for label in (True, False)
        )

    def score_prefix(length: int) -> tuple[float, int]:
        positives, negatives = count_covered(length, (True,))
        return (positives - negatives) / (positives + negatives + 2), operator.sub(
            *count_covered(length, (True, False))
        )

    best_length = max(range(1, len(conditions) + 1), key=score_prefix)
    pruning_score, overall_score = score_prefix(best_length)
    # A later condition with the same feature and direction is tighter, which makes the earlier one redundant.
    tightest = {condition[:2]: condition for condition in conditions[:best_length]}
    return (
        Rule(tuple(tightest.values()), *count_covered(best_length, (True, False)))
        if pruning_score >= 0 and overall_score > 0
        else None
    )
