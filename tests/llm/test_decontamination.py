"""Test the prefix-filtered join against a brute-force search for every window at every position."""

import random
import re

import pytest

from acreline.llm import decontamination
from acreline.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_window_occurrences,
)
from acreline.llm.queries import benchmark_contamination
from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows, run_sql_definition

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_occurrences(
    text: str, items: list[tuple[int, str]], window_size: int
) -> set[tuple[int, int, int]]:
    doc_tokens = reference_tokenize(text)
    occurrences = set()
    for item_id, item_tokens in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(item_tokens))
        windows = {
            tuple(item_tokens[start : start + length])
            for start in range(len(item_tokens) - length + 1)
            if length
        }
        occurrences |= {
            (pos, length, item_id)
            for pos in range(len(doc_tokens))
            if tuple(doc_tokens[pos : pos + length]) in windows
        }
    return occurrences


@pytest.mark.parametrize(("shingle_words", "broadcast_rows"), [(5, 1000), (2, 0)])
def test_occurrences_match_reference_for_small_vocabulary(
    spark, shingle_words, broadcast_rows
):
    rng = random.Random(7)
    items = [
        (n, " ".join(rng.choices("abc", k=size)))
        for n, size in enumerate([0, 1, 2, 4, 6, 7, 8, 9, 30, 30, 60])
    ]
    texts = [(n, "-".join(rng.choices("abcA", k=3 * n))) for n in range(60)] + [
        (99, items[-1][1])
    ]
    occurrences_df = find_window_occurrences(
        create_df(spark, "doc long, text string", texts),
        create_df(spark, ITEM_SCHEMA, items),
        7,
        shingle_words,
        broadcast_rows,
    )
    expected = [
        (doc_id, *occurrence)
        for doc_id, text in texts
        for occurrence in reference_occurrences(text, items, 7)
    ]
    assert sorted_rows(occurrences_df.drop("n_words").collect()) == sorted_rows(
        expected
    )


def test_sample_documents_match_sql_definition(spark, sample_dir):
    expected = run_sql_definition(sample_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)


def test_edge_cases_and_contamination_threshold(spark):
    rng = random.Random(8)
    question = " ".join(f"Q{n}é" for n in range(13))
    items = [
        (1, question),
        (1, question),
        (2, f"first {question}"),
        (3, None),
        (4, "?!"),
        (None, "lone_pair"),
    ]
    items.append((5, random_text(rng, 30_000, "uvwxyz")))
    cases = [
        (1, None, 0, 0, [], False),
        (2, "", 0, 0, [], False),
        (3, f"{question.lower()} {random_text(rng, 247)}", 260, 13, [1, 2], True),
        (4, f"{random_text(rng, 248)} {question}", 261, 13, [1, 2], False),
        (5, question.upper(), 13, 0, [], False),
        (6, question.rpartition(" ")[0], 12, 0, [], False),
        (7, f"FIRST,\n{question}", 14, 14, [1, 2], True),
        (7, f"FIRST,\n{question}", 14, 14, [1, 2], True),
        (7, "another text", 2, 0, [], False),
        (None, "a lone pair", 3, 2, [], True),
        (8, f"{random_text(rng, 200_000)} {question}", 200_013, 13, [1, 2], False),
    ]
    docs = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, [case[:2] for case in cases]),
        "doc",
        "words",
        "n_words",
        "unwanted",
    )
    benchmark_df = with_extra_columns(
        create_df(spark, ITEM_SCHEMA, items), "length", "words"
    )
    expected = [(case[0], *case[2:]) for case in cases]
    assert sorted_rows(
        build_contamination_report(docs, benchmark_df).collect()
    ) == sorted_rows(expected)

    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        1,
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_shared_preamble_does_not_cause_row_explosion(spark, monkeypatch):
    rng = random.Random(5)
    row_counts = []
    original_materialized = decontamination.materialized
    monkeypatch.setattr(
        decontamination,
        "materialized",
        lambda df: row_counts.append((result_df := original_materialized(df)).count())
        or result_df,
    )
    preamble = random_text(rng, 20)
    items = [
        (item_id, f"{preamble} {random_text(rng, 15, 'uvwxyz')}")
        for item_id in range(500)
    ]
    docs = create_df(spark, TEXT_SCHEMA, [(1, " ".join(text for _, text in items))])
    (row,) = build_contamination_report(
        docs, create_df(spark, ITEM_SCHEMA, items)
    ).collect()
    assert (
        row[1:] == (17_500, 17_500, list(range(500)), True)
        and max(row_counts) <= row.n_words
    )


def test_empty_benchmark_or_corpus(spark):
    texts = [(1, "some words")]
    assert sorted_rows(
        build_contamination_report(
            create_df(spark, TEXT_SCHEMA, texts), create_df(spark, ITEM_SCHEMA, [])
        ).collect()
    ) == [(1, 2, 0, [], False)]
    assert (
        build_contamination_report(
            create_df(spark, TEXT_SCHEMA, []), create_df(spark, ITEM_SCHEMA, texts)
        ).collect()
        == []
    )
