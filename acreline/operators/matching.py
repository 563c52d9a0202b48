"""Wildcard and fuzzy text joins, implemented as equi-joins on blocking keys that never miss a match."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    levenshtein,
    like,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    right,
    rtrim,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from acreline.operators.joins import skew_join
from acreline.operators.tagging import union_all
from acreline.sources.workspace import materialized

# Wider blocks mean fewer keys per text, but more texts that share a key without matching.
BLOCK_WIDTH = 2
# Lengths of the literal n-grams used as lookup keys for a wildcard pattern.
NGRAM_SIZES = (3, 8)
# A key shared by more texts than this is extended with further literals, as long as its pattern has any left.
MAX_SELECTIVE_TEXTS = 2


def wildcard_join(
    patterns: DataFrame, texts: DataFrame, pattern_col: str, text_col: str
) -> DataFrame:
    """Join every row of ``patterns`` to the rows of ``texts`` that its pattern matches in full.

    ``_`` matches one character and ``%`` matches zero or more; everything else is a case-insensitive literal.

    A join on ``LIKE`` would compare all pairs. Instead, patterns without wildcards use an equi-join, and the rest
    are checked with ``LIKE`` only against the candidates from :func:`find_wildcard_candidates`.
    """
    keyed_patterns = patterns.withColumn("_pattern", _fold_case(pattern_col))
    keyed_texts = texts.withColumn("_text", _fold_case(text_col))
    has_wildcard = col("_pattern").rlike("[_%]")
    exact_matches = skew_join(
        keyed_texts.withColumn("_pattern", col("_text")),
        keyed_patterns.filter(~has_wildcard),
        "_pattern",
    )
    candidates = find_wildcard_candidates(
        keyed_patterns.filter(has_wildcard), keyed_texts, "_pattern", "_text"
    )
    wildcard_matches = candidates.filter(
        like("_text", replace("_pattern", lit("\\"), lit("\\\\")))
    )
    columns = [*patterns.columns, *texts.columns]
    return exact_matches.select(*columns).union(wildcard_matches.select(*columns))


def find_wildcard_candidates(
    patterns: DataFrame, texts: DataFrame, pattern_col: str, text_col: str
) -> DataFrame:
    """Pair each pattern with the texts that share its blocking key, as every match must. Runs partly eagerly.

    The initial key is the rarest of the pattern's literal parts: its wildcard-free n-grams, and its combined prefix
    and suffix. Until the key is selective, it is extended with the next literal run and its position. Each pattern
    ends up with at most ``MAX_SELECTIVE_TEXTS`` candidates, or with only those that have all its literals in place.
    """
    parsed = patterns.withColumns(
        {
            "_head": regexp_extract(pattern_col, "^[^_%]*", 0),
            "_tail": reverse(regexp_extract(reverse(pattern_col), "^[^_%]*", 0)),
            "_stretches": col(pattern_col).contains("%"),
        }
    )
    keys = array_append(
        _ngram_keys(pattern_col), _prefix_suffix_key(col("_tail"), pattern_col)
    )
    pattern_keys = parsed.select(pattern_col, explode(keys).alias("_key")).distinct()

    affix_specs = parsed.select(
        "_head", F.length("_tail").alias("_tail_length"), "_stretches"
    ).distinct()
    prefixes = transform(
        sequence(lit(0), F.length(text_col)), lambda length: left(text_col, length)
    )
    prefix_matches = skew_join(
        texts.withColumn("_head", explode(prefixes)), affix_specs, "_head"
    )
    text_keys = texts.withColumn("_key", explode(_ngram_keys(text_col))).union(
        prefix_matches.filter(col("_tail_length") <= F.length(text_col)).select(
            *texts.columns,
            _prefix_suffix_key(right(text_col, col("_tail_length")), text_col)
        )
    )

    counts = skew_join(pattern_keys, text_keys.groupBy("_key").count(), "_key", "left")
    rarest = counts.groupBy(pattern_col).agg(
        F.min(struct(zeroifnull("count").alias("_texts"), "_key")).alias("part")
    )
    keyed = skew_join(
        patterns, rarest.select(pattern_col, "part.*"), pattern_col
    ).withColumn("_runs", _literal_runs(pattern_col))
    candidate_dfs = _join_on_extended_keys(
        keyed, text_keys.withColumn("_ends", array(lit(0))), text_col
    )
    return union_all(
        pairs.select(*texts.columns, *patterns.columns) for pairs in candidate_dfs
    )


def _join_on_extended_keys(
    patterns: DataFrame, text_keys: DataFrame, text_col: str
) -> Iterator[DataFrame]:
    """Join patterns to texts, extending each pattern's key by one literal run at a time until it is selective.

    The keys form a trie. A text is probed once per distinct ``place`` at which the patterns with its key continue,
    regardless of their number, and only follows literals that some pattern has there. ``_ends`` holds the possible
    end offsets of its last matched run.
    """
    needs_extension = (col("_texts") > MAX_SELECTIVE_TEXTS) & (size("_runs") > 0)
    extended_key = xxhash64("_key", "_place", "_literal")

    def literal_at(start: Column) -> Column:
        return substr(text_col, start + 1, col("_place.width"))

    while True:
        patterns = materialized(patterns)
        yield skew_join(text_keys, patterns.filter(~needs_extension), "_key")
        if patterns.filter(needs_extension).isEmpty():
            return
        run = col("_runs")[0]
        remaining_runs = F.slice("_runs", 2, size("_runs"))
        patterns = patterns.filter(needs_extension).withColumns(
            {"_place": run["place"], "_literal": run["literal"]}
        )
        probes = skew_join(
            text_keys, patterns.select("_key", "_place").distinct(), "_key"
        )
        probes = probes.withColumn(
            "_literal",
            explode(
                array_distinct(transform(_run_start_offsets(text_col), literal_at))
            ),
        )
        patterns = patterns.withColumns(
            {"_key": extended_key, "_runs": remaining_runs}
        ).drop("_place", "_literal", "_texts")

        matched = skew_join(
            probes.withColumn("_key", extended_key),
            patterns.select("_key").distinct(),
            "_key",
        )
        starts = F.filter(
            _run_start_offsets(text_col),
            lambda start: literal_at(start) == col("_literal"),
        )
        ends = transform(starts, lambda start: start + col("_place.width"))
        text_keys = materialized(
            matched.withColumn("_ends", ends).drop("_place", "_literal")
        )
        patterns = skew_join(
            patterns, text_keys.groupBy("_key").agg(count("*").alias("_texts")), "_key"
        )


def _literal_runs(pattern_col: str) -> Column:
    """Return the pattern's literal runs in order; empty if it is only a prefix and suffix, which its first key covers.

    A run's ``place`` is ``gap`` characters after the previous run, or at least that many after a ``%`` (``floats``).
    The first run after the last ``%`` also has a fixed offset ``from_end``; for the other runs that is 0.
    """
    last_segment = substring_index(pattern_col, "%", -1)
    tokens = regexp_extract_all(rtrim(pattern_col, lit("_%")), lit("[_%]*[^_%]+"), 0)
    anchor_index = regexp_count(pattern_col, lit("[^_%]+")) - regexp_count(
        last_segment, lit("[^_%]+")
    )

    def parse_run(token: Column, index: Column) -> Column:
        literal = ltrim(token, lit("_%"))
        has_variable_gap = token.contains("%")
        position = struct(
            regexp_count(token, lit("_")).alias("gap"),
            has_variable_gap.alias("floats"),
            when(
                has_variable_gap & (index == anchor_index),
                F.length(ltrim(last_segment, lit("_"))),
            )
            .otherwise(0)
            .alias("from_end"),
            F.length(literal).alias("width"),
        )
        return struct(position.alias("place"), literal.alias("literal"))

    return when(col(pattern_col).rlike(r"^[^_%]*[_%]+[^_%]*\z"), array()).otherwise(
        transform(tokens, parse_run)
    )


def _run_start_offsets(text_col: str) -> Column:
    """Return the offsets in the text at which a literal run with the row's ``_place`` can start."""
    position = col("_place")
    min_start = array_min("_ends") + col("_place.gap")
    starts = (
        when(position["from_end"] > 0, array(F.length(text_col) - position["from_end"]))
        .when(position["floats"], sequence(lit(0), F.length(text_col)))
        .otherwise(transform("_ends", lambda end: end + position["gap"]))
    )
    return F.filter(
        starts,
        lambda start: start.between(min_start, F.length(text_col) - position["width"]),
    )


def _ngram_keys(text_col: str) -> Column:
    """Return hashes of the distinct wildcard-free n-grams of a text or pattern."""

    def ngrams(width: int) -> Column:
        starts = sequence(lit(1), greatest(F.length(text_col) - width + 1, lit(1)))
        substrings = transform(
            starts, lambda start: substr(text_col, start, lit(width))
        )
        return F.filter(substrings, lambda gram: F.length(gram) == width)

    literals = F.filter(
        concat(*map(ngrams, NGRAM_SIZES)),
        lambda gram: ~gram.contains("_") & ~gram.contains("%"),
    )
    return array_distinct(transform(literals, lambda gram: xxhash64(gram)))


def _prefix_suffix_key(suffix: Column, text_col: str) -> Column:
    """Hash the row's prefix (``_head``) and ``suffix``, plus the total length unless a ``%`` makes it variable."""
    return xxhash64(
        "_head", when(col("_stretches"), -1).otherwise(F.length(text_col)), suffix
    )


def _fold_case(text_col: str) -> Column:
    """Lower-case each character independently; plain ``lower`` expands İ and is context-sensitive for Σ."""
    return lower(translate(text_col, "İΣ", "iσ"))


def find_one_edit_pairs(
    queries: DataFrame, dictionary: DataFrame, fixed_prefix: int = 0
) -> DataFrame:
    """Return the distinct pairs of texts at Levenshtein distance 1: one insertion, deletion or substitution.

    Each input is a single column of distinct texts, and the two column names must differ. The edit must come
    after the first ``fixed_prefix`` characters.

    Each dictionary text is split into short blocks. One edit affects one block and leaves the text before and
    after it intact, so each block yields a blocking key of that prefix and suffix, and an equi-join on the keys
    finds every match. Texts share a key only if they differ within that block alone, so the rows per key are bounded.
    The queries, usually far fewer, are keyed for each of the three lengths that a match can have.
    """
    (query_col,), (entry_col,) = queries.columns, dictionary.columns
    length = F.length(query_col)
    probes = queries.withColumn(
        "_length", explode(array(length - 1, length, length + 1))
    )
    entries = dictionary.withColumn("_length", F.length(entry_col))
    return (
        skew_join(
            _build_blocking_keys(entries, entry_col, fixed_prefix),
            _build_blocking_keys(probes, query_col, fixed_prefix),
            "_key",
        )
        .filter(levenshtein(query_col, entry_col, threshold=1) == 1)
        .select(query_col, entry_col)
        .distinct()
    )


def _build_blocking_keys(
    texts: DataFrame, text_col: str, fixed_prefix: int
) -> DataFrame:
    length, start = col("_length"), col("_start")
    prefix = left(text_col, start)
    suffix = right(text_col, length - start - BLOCK_WIDTH)
    return (
        texts.filter(length >= fixed_prefix)
        .withColumn(
            "_start", explode(sequence(lit(fixed_prefix), length, lit(BLOCK_WIDTH)))
        )
        .select(text_col, xxhash64(length, start, prefix, suffix).alias("_key"))
    )
