"""Tests for winnowing-based line deduplication against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from acreline.llm.line_dedup import delete_repeated_runs, winnow
from acreline.llm.queries import deduplicated_lines
from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)


def reference_line_dedup(
    texts: dict[int, str], min_lines: int, min_words: int, min_copies: int
) -> dict[int, str]:
    """Deduplicate by brute force, tracking line runs of every length and each line with its adjacent words."""
    line_counts = Counter(
        line.strip() for text in texts.values() for line in text.split("\n")
    )
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, deleted = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, first in enumerate(non_blank_indices):
            line = lines[first].strip()
            before = " ".join(lines[:first]).split()
            after = " ".join(lines[first + 1 :]).split()
            contexts = enumerate([before[-min_words:], after[:min_words]])
            passages = {
                (side, line, *context)
                for side, context in contexts
                if len(context) == min_words
            }
            if passages & seen or ((line,) in seen and line_counts[line] >= min_copies):
                deleted.add(first)
            seen |= passages
            run, word_count = (), 0
            for last in non_blank_indices[start:]:
                run = (*run, lines[last].strip())
                word_count = word_count + len(lines[last].split())
                if run in seen and (len(run) >= min_lines or word_count >= min_words):
                    deleted.update(range(first, last + 1))
                seen.add(run)
        results[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in deleted
        )
    return results


@pytest.mark.parametrize(
    "min_copies", [70, 10_000], ids=["some lines common", "no line common"]
)
@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 12), (2, 1)])
def test_random_repetitive_documents_match_reference(
    spark, min_lines, min_words, min_copies
):
    rng = random.Random(min_lines)
    lines = [
        "",
        "  ",
        *(random_text(rng, word_count) for word_count in (1, 1, 2, 3, 6, 30, 60)),
    ]
    texts = {
        n: "\n".join(
            rng.choice(["", " "]) + line for line in rng.choices(lines, k=n % 17)
        )
        for n in range(80)
    }
    docs = create_df(spark, TEXT_SCHEMA, texts.items()).repartition(5)
    result = delete_repeated_runs(docs, min_lines, min_words, min_copies=min_copies)
    assert dict(result.select("doc_id", "text").collect()) == reference_line_dedup(
        texts, min_lines, min_words, min_copies
    )


def test_sample_documents_match_reference(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    deduplicated_texts = dict(
        deduplicated_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert deduplicated_texts == reference_line_dedup(texts, 3, 10, 3) != texts


def test_keeps_duplicates_only_if_short_rare_and_isolated(spark):
    # All text is synthetic.
    rng = random.Random(5)
    sentence = random_text(rng, 10)
    passage = random_text(rng, 60)
    cases = [
        (1, "one\nAll rights reserved.", "one\nAll rights reserved."),
        (2, "All rights reserved.\ntwo", "two"),
        (3, "three\n All rights reserved.", "three"),
        (4, f"four\n{sentence}", f"four\n{sentence}"),
        (5, f"{sentence}\nfive", "five"),
        (6, f"six {passage}\nThe end", f"six {passage}\nThe end"),
        (7, f"seven {passage}\nThe end", f"seven {passage}"),
        (8, f"A title\n{passage} eight", f"A title\n{passage} eight"),
        (9, f"A title\n{passage} nine", f"{passage} nine"),
        (10, "ten\nThank you.", "ten\nThank you."),
        (10, "ten\nThank you.", "ten\nThank you."),
        (11, "eleven\nThank you.", "eleven\nThank you."),
    ]
    result = delete_repeated_runs(
        create_df(spark, TEXT_SCHEMA, [case[:2] for case in cases])
    ).select("doc_id", "text")
    assert sorted_rows(result.collect()) == sorted_rows(
        (doc_id, text) for doc_id, _, text in cases
    )


def test_winnowing_keeps_about_two_lines_per_window(spark):
    text = "\n".join(map(str, range(6000)))
    assert winnow(
        create_df(spark, "doc long, text string", [(1, text)]), 9, 50
    ).count() == pytest.approx(1200, rel=0.1)


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (None, "a\nb\nc", "a\nb\nc"),
        (1, None, None),
        (2, "", ""),
        (3, "x\na\r\n\nb\nc\ny", "x\ny"),
        (4, "p\nq\nr", "p\nq\nr"),
        (4, "p\nq\nr", "p\nq\nr"),
        (5, "p\nq\nr", ""),
        (6, "same\n" * 1000, "same\n"),
        (7, many_lines, many_lines),
        (8, f"top\n{many_lines}\nend", "top\nend"),
    ]
    docs = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, [case[:2] for case in cases]),
        "doc",
        "numbers",
        "lines",
    )
    result = delete_repeated_runs(docs)
    assert result.columns == [*docs.columns, "deleted_lines"]
    expected = [(doc_id, text, "doc", "numbers", "lines") for doc_id, _, text in cases]
    assert sorted_rows(result.drop("deleted_lines").collect()) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert delete_repeated_runs(create_df(spark, TEXT_SCHEMA, [])).collect() == []
