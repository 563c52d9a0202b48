"""Interpretable quality filtering: two fixed rules, followed by a decision list learned from labelled documents."""

import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, try_divide, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_type

from acreline.llm.corpus import prevent_inlining, unique_column_name
from acreline.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

# Character classes, defined by their UTF-8 leading bytes.
_CHARACTER_CLASSES = {
    "word_chars": bytes(set(range(0x80)) - set(string.whitespace.encode()))
    + bytes(range(0xC0, 0x100)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_ends": b".!?",
}
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_STATISTICS_TYPE = pa.struct(
    dict.fromkeys([*_WORD_COUNTS, *_CHARACTER_CLASSES], pa.int64())
)

# Ratio features available to rules in addition to the word count, as (numerator, denominator) statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, without truncation. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_top_word`` is the frequency of
    the most common word, and ``n_repeat_words`` counts the words covered by a repeated 5-gram. Blank lines are ignored,
    and ``n_dup_lines`` counts duplicates of an earlier line. ``n_symbols`` counts the characters ``#*$%&|<>``.
    """
    class_masks = np.array(
        [
            np.isin(np.arange(256), list(leading_bytes))
            for leading_bytes in _CHARACTER_CLASSES.values()
        ],
        np.int64,
    )

    def compute_counts(content: bytes) -> tuple[int, ...]:
        return (
            *_word_counts(content),
            *(
                class_masks
                @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            ).tolist(),
        )

    @arrow_udf(from_arrow_type(_STATISTICS_TYPE))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_counts(value.as_py() or b"") for value in texts], _STATISTICS_TYPE
        )

    return compute_statistics(text.cast("binary"))


def quality_features(statistics: Column) -> Column:
    """Build the struct of rule features from :func:`text_statistics`. Ratios with a zero denominator are 0."""
    ratios = (
        zeroifnull(try_divide(statistics[numerator], statistics[denominator])).alias(
            name
        )
        for name, (numerator, denominator) in RATIOS.items()
    )
    return struct(statistics["n_words"].alias("n_words"), *ratios)


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a text has too few words, or too high a fraction of them in repeated n-grams."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def fit_quality_rules(
    labelled_docs: DataFrame, statistics: Column, is_good: Column
) -> DecisionList:
    """Learn rules that reject low-quality texts from the :func:`text_statistics` of all labelled rows.

    The base rules apply first, so rows they reject are excluded from training, as are null labels. Rows with identical
    statistics each count with their own label. No rules are learned unless both classes are present.
    """
    with_stats = labelled_docs.select(
        prevent_inlining(statistics).alias("statistics"), is_good.alias("good")
    )
    training_data = with_stats.filter(~fails_base_rules(col("statistics")))
    return learn_decision_list(
        training_data, quality_features(col("statistics")), ~col("good")
    )


def quality_verdict(statistics: Column, rules: DecisionList) -> Column:
    """Return a struct of ``base_failed``, ``kept`` and, if the base rules pass, the first learned ``rule`` that rejects the text."""
    base_failed = fails_base_rules(statistics)
    rule = when(~base_failed, rules.first_rule(quality_features(statistics)))
    return struct(
        base_failed.alias("base_failed"),
        (~base_failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows rejected by any rule. Preserves all columns and requires no shuffle.

    Null and empty texts fail the base rules. Duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    stats_col = unique_column_name(docs, "statistics")
    with_stats = docs.withColumn(
        stats_col, prevent_inlining(text_statistics(col(text_col)))
    )
    return with_stats.filter(quality_verdict(col(stats_col), rules)["kept"]).drop(
        stats_col
    )


def _word_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    frequencies = Counter(words).values()
    repeated_count = _count_repeated_words(words)
    return (
        len(words),
        len(frequencies),
        max(frequencies, default=0),
        repeated_count,
        len(lines),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW_WORDS)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    repeat_starts = np.flatnonzero([ngram_counts[ngram] > 1 for ngram in ngrams])
    return (
        int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
