"""Tests that each pipeline stage removes only the test records that target it. All text is synthetic."""

import random

import pytest

import corpus_pipeline
from acreline.sources import files
from acreline.sources.workspace import materialized, get_checkpoint_dir
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)
from tests.support.session import capture_physical_plans

RNG = random.Random(12)
QUESTION = random_text(RNG, 20)
BOILERPLATE = random_text(RNG, 60)
ORIGINAL = random_text(RNG, 30_000)
LINES = [random_text(RNG, 100) for _ in range(300)]
TEXTS = {
    **{doc_id: random_text(RNG, 80) for doc_id in range(30)},
    100: None,
    101: "",
    102: "404 - 500",
    200: f"{random_text(RNG, 80)}\n{BOILERPLATE}",
    201: f"{BOILERPLATE}\n{random_text(RNG, 80)}",
    202: f"{BOILERPLATE}\n",
    300: ORIGINAL,
    301: f"{ORIGINAL} abc",
    304: "\n".join(LINES),
    305: "\n".join([*LINES[:150], f"{LINES[150]} abc", *LINES[151:]]),
    400: f"{random_text(RNG, 80)} {QUESTION.upper()}",
}
ROWS = [
    (n, text, "xx" if n % 5 else None, ["a", "b", "b", None][n % 4], len(text or ""))
    for n, text in TEXTS.items()
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_corpus_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def write_corpus_folder(spark, output_dir, documents: list[tuple]) -> str:
    create_df(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    labels = [(0, 1, 0), (0, 1, 0), (1, None, 0), (2, 0, None), (None, 0, 1)]
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*ROWS, ROWS[1]]),
        "deleted_lines",
        "doc",
        "unwanted",
        "tokens",
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids, expected_dtypes = sorted([*TEXTS, 1]), docs.dtypes
    for (_, stage), removed_ids in zip(
        filter_stages, [{100, 101, 102}, {202}, {301, 305}, {400}], strict=True
    ):
        docs = materialized(stage(spark, docs, data_dir))
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in removed_ids]
        output_rows = docs.collect()
        assert (
            docs.dtypes == expected_dtypes
            and sorted(row.doc_id for row in output_rows) == expected_ids
        )
    assert all(
        row.n_chars == len(row.text) and row.deleted_lines == "deleted_lines"
        for row in output_rows
    )
    assert {
        row.doc_id: row.text for row in output_rows if row.text != TEXTS[row.doc_id]
    } == {201: TEXTS[201].split("\n")[1]}

    mixed_df = mix_stage(spark, docs, data_dir)
    assert mixed_df.columns == [*docs.columns, "rate", "copy"]
    rates = dict(mixed_df.select("source", "rate").collect())
    assert rates["b"] > 1 > rates.get("a", 0)


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        ("line_dedup", []),
        ("simhash_near_dedup", [2, 3]),
        ("benchmark_decontamination", []),
        ("source_mixing", [1, 2, 3]),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, data_dir, stage, removed
):
    # IDs 304 and 305 are near-duplicates in data_dir, but are given unrelated texts here.
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, TEXTS[4]),
        (304, TEXTS[5]),
        (305, TEXTS[6]),
        *[(7, ORIGINAL)] * 2,
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in texts]),
        "rate",
        "copy",
        "node",
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir).select(
        *docs.columns
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        row for row in docs.collect() if row.doc_id not in removed
    )


def test_near_dedup_stage_does_not_broadcast(spark, data_dir):
    docs = create_df(spark, DOCUMENT_SCHEMA, ROWS)
    plans = capture_physical_plans(
        spark,
        lambda: corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir).count(),
    )
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def test_handles_empty_corpus_and_retains_only_final_checkpoint(spark, tmp_path):
    data_dir = write_corpus_folder(spark, tmp_path, [])
    existing_checkpoints = set(files.list_child_names(spark, get_checkpoint_dir(spark)))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
    assert (
        len(
            set(files.list_child_names(spark, get_checkpoint_dir(spark)))
            - existing_checkpoints
        )
        == 1
    )
