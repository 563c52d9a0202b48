"""Materialize intermediate data to shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from acreline.sources import files

# Parquet codec that compresses tables of names, numbers and arrays better than Spark's default.
COMPACT_CODEC = "zstd"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_TABLES: ContextVar[list[DataFrame] | None] = ContextVar(
    "tables made in a scratch block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="acreline-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/acreline-{label}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint, but later reads also get column pruning and accurate size
    statistics, whereas a checkpoint inherits size estimates that compound with every loop iteration.
    The data is deleted by :func:`release_materialized`, at the end of a :func:`scratch` block, or on application exit.
    If ``compact`` is true, it is written with ``COMPACT_CODEC`` instead of the session's compression codec.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "stage")
    rows.write.parquet(
        path, mode="errorifexists", compression=COMPACT_CODEC if compact else None
    )
    files.register_cleanup_on_exit(spark, path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    if (scratch_dfs := _SCRATCH_TABLES.get()) is not None:
        scratch_dfs.append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialized` DataFrames, which must not be read again. Ignore other DataFrames."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            files.remove_folder(df.sparkSession, path)


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, release every DataFrame materialized within the block. Write or collect results before it ends."""
    scratch_dfs: list[DataFrame] = []
    token = _SCRATCH_TABLES.set(scratch_dfs)
    try:
        yield
    finally:
        _SCRATCH_TABLES.reset(token)
        release_materialized(*scratch_dfs)


def materialize_with_cleanup(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``job(*args)`` and release all intermediate DataFrames that the job materialized."""
    outer_context = copy_context()
    with scratch():
        return outer_context.run(materialized, job(*args))


@contextmanager
def held(rows: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Yield a :func:`materialized` DataFrame and release it on exit, so that streaming jobs do not leak files."""
    materialized_df = materialized(rows, compact)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)
