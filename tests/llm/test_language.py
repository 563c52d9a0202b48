"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from acreline.llm import language
from acreline.llm.fitting import sample_training_data
from acreline.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from acreline.llm.queries import language_predictions
from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"
RNG = random.Random(5)
EXAMPLES = [
    (lang, random_text(RNG, 60, letters))
    for lang, letters in [("aa", "abcdé"), ("bb", "cdefg")] * 10
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*EXAMPLES, (None, "zzz"), ("cc", None), ("cc", "")],
        ),
        order=3,
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusions."""
    counts = defaultdict(Counter)
    for data in (b" " * order + example.lower().encode() for example in training_texts):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[pos - depth : pos]][data[pos]] += 1
    data = b" " * order + text.lower().encode()
    bits = 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            if byte_counts := counts.get(data[pos - depth : pos]):
                total = len(byte_counts) + sum(
                    count for byte, count in byte_counts.items() if byte not in excluded
                )
                bits -= math.log2((byte_counts[data[pos]] or len(byte_counts)) / total)
                if byte_counts[data[pos]]:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_are_exact_across_chunks(model, monkeypatch):
    monkeypatch.setattr(language, "_CHUNK_BYTES", 37)
    texts = [
        "",
        "A",
        "Cab é😀 \x00xyz",
        random_text(RNG, 80, "abcdéfgz"),
        EXAMPLES[0][1],
    ]
    bits, sizes = model.code_lengths(pa.array(texts))
    assert list(sizes) == [len(text.encode()) for text in texts]
    for column, name in enumerate(model.languages):
        training_texts = [text for lang, text in EXAMPLES if lang == name]
        assert list(bits[:, column]) == pytest.approx(
            [reference_code_length(training_texts, text, 3) for text in texts]
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    corrupted_lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = language_predictions(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    assert (
        len(rows) == docs.count()
        and rows.score.between(0, 1).all()
        and "xx" not in set(rows.lang_pred)
    )
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98


def test_training_sample_is_bounded_untruncated_and_covers_all_labels(spark):
    rows = (
        [("common", random_text(RNG, 20)) for _ in range(2000)]
        + [("common", "copy")] * 900
        + [("rare", "x" * 50_000)]
    )
    sample, row_counts = sample_training_data(
        create_df(spark, "label string, text string", rows), max_bytes=20_000
    )
    sampled_rows = [tuple(row) for row in sample.collect()]
    assert row_counts == {"common": 2900, "rare": 1}
    assert (
        len(set(sampled_rows)) == len(sampled_rows)
        and set(sampled_rows) <= set(rows)
        and rows[-1] in sampled_rows
    )
    assert (
        10_000
        <= sum(len(text) for label, text in sampled_rows if label == "common")
        < 10_200
    )


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = 15!", "und"),
        (4, "ABBA ABÉ", "aa"),
        (4, "ABBA ABÉ", "aa"),
        (None, "effg gef", "bb"),
        (
            5,
            random_text(RNG, 2000, "abé") + " " + random_text(RNG, 300_000, "efg"),
            "bb",
        ),
    ]
    docs = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, [case[:2] for case in cases]),
        "prediction",
        "score",
        "lang",
    )
    predictions = identify_languages(docs, model).collect()
    assert sorted_rows(row[:2] for row in predictions) == sorted_rows(
        case[::2] for case in cases
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)

    unknown_script_df = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, [(6, "совсем другой язык")]), *docs.columns[2:]
    )
    identified_df = keep_identified(docs.union(unknown_script_df), model)
    assert identified_df.columns == docs.columns
    assert sorted_rows(identified_df.select("doc_id").collect()) == [
        (4,),
        (4,),
        (5,),
        (None,),
    ]


def test_score_tie_selects_first_language(spark):
    tied_model = fit_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert identify_languages(
        create_df(spark, TEXT_SCHEMA, [(1, "same")]), tied_model
    ).first()[1:3] == ("a", 0.5)


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    docs = create_df(spark, TEXT_SCHEMA, [(1, "words"), (2, "42")])
    assert sorted_rows(identify_languages(docs, empty_model).collect()) == [
        (1, "und", 0.0, None),
        (2, "und", 0.0, None),
    ]
    assert [row.doc_id for row in keep_identified(docs, empty_model).collect()] == [1]
    assert identify_languages(create_df(spark, TEXT_SCHEMA, []), model).collect() == []
