"""Tests for schema validation, catalog tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from acreline.operators.concurrency import map_concurrently
from acreline.sources import files
from acreline.sources.schemas import SCHEMAS, SchemaError
from acreline.sources.tables import Tables
from acreline.sources.workspace import (
    materialized,
    scratch,
    materialize_with_cleanup,
    get_checkpoint_dir,
)
from tests.support.compare import values


def test_schema_error_lists_all_mismatches(spark, tiny_dir, tmp_path):
    staff_df = Tables.from_folder(spark, tiny_dir).staff
    staff_df.drop("job_title").withColumn("user_id", lit("7")).write.parquet(
        f"{tmp_path}/staff.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="table staff: user_id is string, not bigint; job_title is missing",
    ):
        Tables.from_folder(spark, str(tmp_path))["staff"]


def test_extra_and_reordered_columns_are_accepted(spark, tiny_dir):
    staff_df = Tables.from_folder(spark, tiny_dir).staff
    reordered_df = staff_df.select(
        lit(1).alias("extra"), *(name.upper() for name in reversed(staff_df.columns))
    )
    assert (
        Tables.from_frames(staff=reordered_df).staff.columns
        == SCHEMAS["staff"].fieldNames()
    )


def test_loads_tables_from_catalog(spark, tiny_dir):
    staff_df = Tables.from_folder(spark, tiny_dir).staff
    staff_df.createOrReplaceGlobalTempView("staff")
    assert Tables.from_catalog(spark, "global_temp").staff.count() == staff_df.count()


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    file_uris = materialized(spark.range(3)).inputFiles()
    assert file_uris and all(
        Path(uri.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for uri in file_uris
    )


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    def run_job():
        return materialized(map_concurrently(materialized, [spark.range(3)])[0])

    initial_entries = set(files.list_child_names(spark, get_checkpoint_dir(spark)))
    with scratch():
        assert materialize_with_cleanup(run_job).count() == 3
        assert (
            len(
                set(files.list_child_names(spark, get_checkpoint_dir(spark)))
                - initial_entries
            )
            == 1
        )
    assert (
        set(files.list_child_names(spark, get_checkpoint_dir(spark))) == initial_entries
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
