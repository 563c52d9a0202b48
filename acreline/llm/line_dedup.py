"""Deduplicate runs of consecutive lines using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from acreline.llm.corpus import (
    prevent_inlining,
    document_key,
    let,
    hint_shuffle_hash,
    unique_column_name,
)
from acreline.operators.joins import skew_join
from acreline.sources.workspace import materialized, release_materialized

MIN_LINES = 3
MIN_WORDS = 10
MIN_COPIES = 3

_WHITESPACE = " \t\r\f\v"


def delete_repeated_runs(
    docs_df: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    deleted_col: str = "deleted_lines",
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove every run of lines that also starts at an earlier position in the corpus.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, making a chance match unlikely.
    A shorter line qualifies on its own if it occurs at least ``min_copies`` times in the corpus, or if it recurs
    with the same ``min_words`` words before or after it, as in a passage copied from mid-line. Only duplicates
    that are short, rare and isolated are retained. Occurrences are ordered by document id, then line number,
    so the first occurrence of every line is kept. Lines are trimmed before comparison. Blank lines do not
    interrupt a run, and are removed with it if they fall inside it. ``deleted_col`` holds the sorted,
    zero-based numbers of the deleted lines.

    All rows are returned with their other columns unchanged. Texts are compared without truncation. A null text stays
    null, and a text with all lines removed becomes empty. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash, and null ids sort first. Empty input gives
    empty output.
    """
    if min_lines < 2:
        raise ValueError(
            "min_lines must be 2 or more; set min_words to 1 to delete every repeated line"
        )
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )
    fingerprints_df = materialized(winnow(texts_df, min_lines, min_words))
    short_lines_df = materialized(_extract_short_lines(texts_df, min_words))
    runs_df = _find_matching_runs(fingerprints_df, min_lines, min_words).unionByName(
        _find_single_line_runs(short_lines_df, min_copies)
    )
    key_col = unique_column_name(docs_df, "doc")
    line_numbers_col = unique_column_name(docs_df, "numbers")
    deletions_df = materialized(
        _find_duplicate_lines(runs_df).toDF(key_col, line_numbers_col)
    )
    release_materialized(fingerprints_df, short_lines_df)

    joined_df = docs_df.join(
        hint_shuffle_hash(deletions_df),
        document_key(id_col, text_col) == col(key_col),
        "left",
    )
    deduplicated_text = when(isnull(line_numbers_col), col(text_col)).otherwise(
        _remove_lines(col(text_col), col(line_numbers_col))
    )
    deduplicated_df = joined_df.withColumns(
        {text_col: deduplicated_text, deleted_col: coalesce(line_numbers_col, array())}
    )
    return deduplicated_df.drop(*{key_col, line_numbers_col} - {deleted_col})


def winnow(texts_df: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Select fingerprint lines from ``(doc, text)`` rows, returning ``doc, fingerprint, context, centre``.

    A window is the shortest qualifying run starting at a line. Its fingerprint is the line with the minimum hash,
    the rightmost on ties. Every qualifying run contains a full window, so all its occurrences select the same line.
    ``context`` holds the hash, word count and number of nearby lines; ``centre`` is the fingerprint's index in it.
    """
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    line_features = transform(
        trimmed_lines,
        lambda line, line_number: struct(
            xxhash64(line).alias("hash"),
            regexp_count(line, lit(r"\S+")).alias("words"),
            line_number.alias("number"),
        ),
    )
    lines = col("lines")

    def select_fingerprint_index(_: Column, start: Column) -> Column:
        runs = (F.slice(lines, start + 1, length) for length in range(1, min_lines + 1))
        return start + coalesce(
            *(
                when(
                    _meets_min_length(run, min_lines, min_words),
                    _rightmost_min_index(run),
                )
                for run in runs
            )
        )

    def build_fingerprint(index: Column) -> Column:
        centre = least(index, lit(min_lines - 1))
        context = F.slice(lines, index - centre + 1, centre + min_lines)
        return struct(
            lines[index]["hash"].alias("fingerprint"),
            context.alias("context"),
            centre.alias("centre"),
        )

    nonblank_lines_df = texts_df.select(
        "doc",
        prevent_inlining(F.filter(line_features, lambda line: line["words"] > 0)).alias(
            "lines"
        ),
    )
    fingerprint_indices = array_distinct(
        array_compact(transform(lines, select_fingerprint_index))
    )
    return nonblank_lines_df.select(
        "doc", inline(transform(fingerprint_indices, build_fingerprint))
    )


def _meets_min_length(run: Column, min_lines: int, min_words: int) -> Column:
    return (size(run) >= min_lines) | (
        aggregate(run["words"], lit(0), lambda acc, x: acc + x) >= min_words
    )


def _rightmost_min_index(run: Column) -> Column:
    return size(run) - array_position(
        reverse(run["hash"]), array_min(run["hash"])
    ).cast("int")


def _find_matching_runs(
    fingerprints_df: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Find positions that share a fingerprint and extend each in both directions into candidate runs.

    Matching extensions can then be found by grouping, which avoids pairwise comparison. Extensions are
    capped at ``min_lines`` lines because a longer match is covered by overlapping runs of that length,
    each with its own fingerprint.
    """
    duplicate_fingerprints_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    max_lines_after = least(
        min_lines - 1 - col("up"), size("context") - 1 - col("centre")
    )
    run = expr("slice(context, centre - up + 1, up + down + 1)")
    return (
        skew_join(
            fingerprints_df, duplicate_fingerprints_df, "fingerprint", "left_semi"
        )
        .withColumn("up", explode(sequence(lit(0), "centre")))
        .withColumn("down", explode(sequence(lit(0), max_lines_after)))
        .filter(_meets_min_length(run, min_lines, min_words))
        .select(
            run["hash"].alias("hashes"),
            struct("doc", array_min(run["number"]).alias("line")).alias("start"),
            array_max(run["number"]).alias("last_line"),
        )
    )


def _extract_short_lines(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return ``doc, line, hash, before, after`` for non-blank lines with fewer than ``min_words`` words.

    ``before`` and ``after`` hash the ``min_words`` words on each side of the line, or are null if there are fewer.
    """

    def extract_line_features(line: Column, line_number: Column) -> Column:
        return let(
            regexp_extract_all(line, lit(r"\S+"), 0),
            lambda words: struct(
                line_number.alias("number"),
                xxhash64(btrim(line, lit(_WHITESPACE))).alias("hash"),
                size(words).alias("words"),
                F.slice(words, 1, min_words).alias("head"),
                F.slice(
                    words, greatest(size(words) - min_words + 1, lit(1)), min_words
                ).alias("tail"),
            ),
        )

    def hash_context(words: Column) -> Column:
        return when(size(words) == min_words, xxhash64(words))

    def build_short_line_record(line: Column, index: Column) -> Column:
        num_lines_before = least(index, lit(min_words))
        words_before = flatten(
            F.slice("lines", index - num_lines_before + 1, num_lines_before)["tail"]
        )
        words_after = flatten(F.slice("lines", index + 2, min_words)["head"])
        record = struct(
            line["number"].alias("line"),
            line["hash"].alias("hash"),
            hash_context(F.slice(words_before, -min_words, min_words)).alias("before"),
            hash_context(F.slice(words_after, 1, min_words)).alias("after"),
        )
        return when(line["words"] < min_words, record)

    lines = F.filter(
        transform(split("text", "\n"), extract_line_features),
        lambda line: line["words"] > 0,
    )
    nonblank_lines_df = texts_df.select("doc", prevent_inlining(lines).alias("lines"))
    return nonblank_lines_df.select(
        "doc", inline(array_compact(transform("lines", build_short_line_record)))
    )


def _find_single_line_runs(short_lines_df: DataFrame, min_copies: int) -> DataFrame:
    """Convert duplicate short lines to runs. Frequent lines match on hash alone; rare ones also need equal context."""
    start = struct("doc", "line")
    duplicate_counts_df = (
        short_lines_df.groupBy("hash")
        .agg(count_distinct(start).alias("copies"))
        .filter("copies > 1")
    )
    context_keys = array(
        when(isnotnull("before"), array("before", "hash")),
        when(isnotnull("after"), array("hash", "after")),
    )
    match_keys = when(col("copies") >= min_copies, array(array("hash"))).otherwise(
        array_compact(context_keys)
    )
    return skew_join(short_lines_df, duplicate_counts_df, "hash").select(
        explode(match_keys).alias("hashes"),
        start.alias("start"),
        col("line").alias("last_line"),
    )


def _find_duplicate_lines(runs_df: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by any occurrence of a run other than the first."""
    first_occurrences_df = runs_df.groupBy("hashes").agg(
        F.min("start").alias("first_start")
    )
    duplicate_runs_df = skew_join(runs_df, first_occurrences_df, "hashes").filter(
        "start > first_start"
    )
    line_numbers_df = duplicate_runs_df.select(
        "start.doc", explode(sequence("start.line", "last_line")).alias("number")
    )
    return line_numbers_df.groupBy("doc").agg(sort_array(collect_set("number")))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
