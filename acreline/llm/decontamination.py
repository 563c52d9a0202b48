"""Detect benchmark text in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is represented as a set of word shingles with offsets. A document can contain the
window only if it contains the window's prefix when shingles are ordered by rarity. For full containment, that prefix
is the single rarest shingle. Only positions that match it and have room for the whole window are verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from acreline.llm.corpus import (
    ascii_lower,
    prevent_inlining,
    document_key,
    exclude_keys,
)
from acreline.llm.sieve import flag_possible_members
from acreline.operators.joins import BROADCAST_ROWS, lookup_join, skew_join
from acreline.sources.workspace import held, materialized, release_materialized

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5

# Bytes of benchmark text per task. Tables derived from the benchmark are partitioned by its size, not the corpus's.
_ITEM_BYTES_PER_TASK = 1 << 20
# Lowercase ASCII letters, digits, and all non-ASCII characters.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def build_contamination_report(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_words``, ``n_hit``, sorted matching ``item_ids``, and ``contaminated`` flag.

    ``items_df`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.
    A document word is a hit if it falls within an occurrence of a window. A document is contaminated if it
    has at least one hit and at least ``min_hit_percent`` percent of its words are hits.

    Null and empty texts have no words in either input, and long texts are searched in full. Rows with a null or
    duplicate id are each evaluated on their own text. Duplicate items count once, and items with a null id produce
    hits but are not listed. Other columns are ignored. An empty benchmark gives no hits; an empty corpus, no rows.
    """
    occurrences_df, item_sets_df, scanned_df = _search_windows(
        _keyed_texts(docs_df, id_col, text_col), items_df, window_words
    )
    matched_items_df = skew_join(
        occurrences_df.select("doc", "item_set").distinct(), item_sets_df, "item_set"
    )
    item_ids_df = matched_items_df.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts_df = scanned_df.filter("opens_text").select("doc", "n_words")
    report_df = skew_join(
        word_counts_df,
        _count_hit_words(occurrences_df).drop("n_words").join(item_ids_df, "doc"),
        "doc",
        "left",
    ).select(
        col("doc.id").alias(id_col),
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return report_df.withColumn("contaminated", _is_contaminated(min_hit_percent))


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` flags as contaminated, preserving all columns."""
    occurrences_df, item_sets_df, scanned_df = _search_windows(
        _keyed_texts(docs_df, id_col, text_col), items_df, window_words
    )
    release_materialized(item_sets_df, scanned_df)
    contaminated_df = _count_hit_words(occurrences_df).filter(
        _is_contaminated(min_hit_percent)
    )
    return exclude_keys(
        docs_df, document_key(id_col, text_col), contaminated_df.select("doc")
    )


def find_window_occurrences(
    texts_df: DataFrame,
    items_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return all window occurrences in ``(doc, text)`` rows as ``doc, n_words, start, length, item_id``, in words.

    The texts are scanned once and never shuffled. Only shingles that pass a Bloom filter of the benchmark shingles
    move downstream. Broadcasts are limited to ``broadcast_rows`` rows regardless of benchmark size.
    Hashes are only used to generate candidates; the final step compares the actual words.
    """
    occurrences_df, item_sets_df, scanned_df = _search_windows(
        texts_df, items_df, window_words, shingle_words, broadcast_rows
    )
    release_materialized(scanned_df)
    return skew_join(occurrences_df, item_sets_df, "item_set").drop("item_set")


def _search_windows(
    texts_df: DataFrame,
    items_df: DataFrame,
    window_words: int,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the materialized occurrences, ``item_set`` to ``item_id`` mapping, and :func:`_scan_shingles` output.

    Many items may share a window, such as a common instruction. Each distinct window is searched for once, and its
    occurrences reference the item set rather than the individual items.
    """
    num_partitions = (
        1
        + (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // _ITEM_BYTES_PER_TASK
    )
    with held(
        _build_windows(items_df, window_words, shingle_words).coalesce(num_partitions)
    ) as item_windows_df:
        digests = (
            bit_xor(xxhash64(lit(seed), "item_id")).alias(f"digest_{seed}")
            for seed in (1, 2)
        )
        distinct_df = item_windows_df.groupBy("shingles", "length", "width").agg(
            struct(*digests).alias("item_set")
        )
        windows_df = materialized(distinct_df.coalesce(num_partitions))
        memberships_df = (
            skew_join(item_windows_df, windows_df, "shingles")
            .select("item_set", "item_id")
            .distinct()
        )
        item_sets_df = materialized(memberships_df.coalesce(num_partitions))
    window_shingles_df = windows_df.select(
        "shingles", "length", "width", posexplode("shingles").alias("offset", "shingle")
    )
    window_shingles_df = window_shingles_df.withColumn(
        "token", xxhash64(split("shingle", " "))
    ).drop("shingle")
    widths = sorted(
        row.width for row in windows_df.select("width").distinct().collect()
    ) or [shingle_words]
    scanned_df = materialized(
        _scan_shingles(
            texts_df,
            window_shingles_df.select("token"),
            widths,
            slots=max(broadcast_rows, 1),
        )
    )
    postings_df = scanned_df.filter(isnotnull("shingle"))

    prefixes_df = materialized(
        _build_prefix_index(window_shingles_df, postings_df).coalesce(num_partitions)
    )
    candidates_df = (
        lookup_join(
            postings_df.drop("width"), prefixes_df, "token", "inner", broadcast_rows
        )
        .filter(
            "length <= n_words AND offset <= position AND position - offset + length <= n_words"
        )
        .select("doc", "n_words", expr("position - offset AS start"), "length", "width")
    )
    positions_df = candidates_df.withColumn(
        "position", expr("explode(sequence(start, start + length - width))")
    )
    candidate_shingles_df = (
        positions_df.join(
            postings_df.select("doc", "width", "position", "shingle").distinct(),
            ["doc", "width", "position"],
        )
        .groupBy(*candidates_df.columns)
        .agg(
            sort_array(collect_set(struct("position", "shingle")))["shingle"].alias(
                "shingles"
            )
        )
        .filter("size(shingles) = length - width + 1")
    )
    matches_df = skew_join(
        candidate_shingles_df, windows_df.select("shingles", "item_set"), "shingles"
    )
    occurrences_df = materialized(
        matches_df.select("doc", "n_words", "start", "length", "item_set")
    )
    release_materialized(windows_df, prefixes_df)
    return occurrences_df, item_sets_df, scanned_df


def _keyed_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs_df.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )


def _tokenize() -> Column:
    lowercased = ascii_lower(coalesce("text", lit("")))
    return prevent_inlining(regexp_extract_all(lowercased, lit(_WORD), 0)).alias(
        "words"
    )


def _build_windows(
    items_df: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows, with ``length`` in words and ordered ``shingles`` of ``width`` words."""
    shingles = expr(
        "transform(sequence(1, length - width + 1), i -> concat_ws(' ', slice(window, i, width)))"
    )
    return (
        items_df.select("item_id", _tokenize())
        .filter("size(words) > 0")
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn("first", expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr("item_id", "length", "slice(words, first, length) AS window")
        .distinct()
        .withColumn("width", least("length", lit(shingle_words)))
        .select("item_id", "length", "width", shingles.alias("shingles"))
    )


def _scan_shingles(
    texts_df: DataFrame, vocabulary_df: DataFrame, widths: list[int], slots: int
) -> DataFrame:
    """Return the document positions whose ``shingle`` hash (``token``) may be in the benchmark vocabulary.

    The first position (``opens_text``) is always kept, so the same pass yields ``n_words`` for every row.
    """
    shingle = expr("slice(words, position + 1, width)")
    shingles_df = (
        texts_df.select("doc", _tokenize())
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "position", expr("explode(sequence(0, greatest(size(words) - width, 0)))")
        )
        .select(
            "doc",
            size("words").alias("n_words"),
            "width",
            "position",
            shingle.alias("shingle"),
        )
        .withColumns(
            {
                "token": xxhash64("shingle"),
                "opens_text": expr(f"position = 0 AND width = {widths[0]}"),
            }
        )
    )
    return (
        flag_possible_members(shingles_df, vocabulary_df, "token", "known", slots)
        .filter("known OR opens_text")
        .withColumn(
            "shingle",
            when(expr("known AND width <= n_words"), concat_ws(" ", "shingle")),
        )
        .drop("known")
    )


def _build_prefix_index(
    window_shingles_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Return each window's rarest shingle by corpus frequency, with its offset in the window.

    Entries are deduplicated so that each posting generates a bounded number of candidates. Windows containing
    a shingle that is absent from the corpus are dropped.
    """
    frequencies_df = skew_join(
        window_shingles_df, postings_df.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest_df = frequencies_df.groupBy("shingles", "length", "width").agg(
        F.min(struct("count", "token", "offset")).alias("r")
    )
    return (
        rarest_df.filter("r.count > 0")
        .select("r.token", "r.offset", "length", "width")
        .distinct()
    )


def _count_hit_words(occurrences_df: DataFrame) -> DataFrame:
    """Count the words covered by at least one occurrence, for each document with a match."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    spans = sort_array(collect_set(struct("start", "length")))
    coverage = aggregate(spans, expr("struct(0 AS words, 0 AS end)"), merge_span)
    return occurrences_df.groupBy("doc", "n_words").agg(
        coverage["words"].alias("n_hit")
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    hit_count = col("n_hit").cast("long")
    word_count = col("n_words").cast("long")
    return (hit_count > 0) & (100 * hit_count >= min_hit_percent * word_count)
