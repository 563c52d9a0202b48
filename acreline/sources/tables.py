"""Load and register the source tables for a run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acreline.operators.concurrency import map_concurrently
from acreline.sources import files
from acreline.sources.schemas import SCHEMAS, conform_to_schema

# Table name suffixes for a catalog source that is a view over a bucketed table and an unbucketed table.
BUCKETED, LOOSE = "_bucketed", "_loose"


def table_path(data_dir: str, name: str) -> str:
    """Return a source table's path under ``data_dir``. It may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_planning_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an optional planning table from ``data_dir`` and validate its schema. Return ``None`` if it is missing."""
    path = table_path(data_dir, name)
    return (
        conform_to_schema(name, spark.read.parquet(path))
        if files.list_child_names(spark, path)
        else None
    )


def register_sources(spark: SparkSession, data_dir: str, schema: str) -> None:
    """Register the sources in ``data_dir`` as external tables in an existing catalog schema, without copying data."""
    for name in SCHEMAS:
        spark.catalog.createTable(
            f"{schema}.{name}",
            files.qualify_path(spark, table_path(data_dir, name)),
            "parquet",
        )


class Tables:
    """Attribute-style access to the source tables, such as ``tables.wells``.

    Each table is lazily loaded and validated against its schema on first access, so a job requires only the
    tables it reads.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        is_split: Callable[[str], bool] = lambda name: False,
    ) -> None:
        self._open_table = load_table
        self._is_split = is_split
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Load tables stored as ``<data_dir>/<name>.parquet``."""
        return cls(lambda name: spark.read.parquet(table_path(data_dir, name)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Load tables or views registered as ``<database>.<name>``."""
        return cls(
            lambda name: spark.table(f"{database}.{name}"),
            lambda name: spark.catalog.tableExists(f"{database}.{name}{BUCKETED}"),
        )

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> "Tables":
        """Wrap existing DataFrames, which may come from any source that Spark can read."""
        return cls(dfs.__getitem__)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden, for what-if runs."""

        def load_table(name: str) -> DataFrame:
            return (
                overrides[name]
                if name in overrides
                else self[name] if name in SCHEMAS else self._open_table(name)
            )

        return Tables(
            load_table, lambda name: name not in overrides and self._is_split(name)
        )

    def parts(self, name: str) -> dict[str, DataFrame]:
        """Return a table's ``BUCKETED`` and ``LOOSE`` (unbucketed) parts. An unsplit table has only ``LOOSE``."""
        if not self._is_split(name):
            return {LOOSE: self[name]}
        return {
            suffix: conform_to_schema(name, self._open_table(name + suffix))
            for suffix in (BUCKETED, LOOSE)
        }

    def check(self, *names: str) -> None:
        """Eagerly load the given tables in parallel to fail fast on schema errors."""
        if unloaded_names := [name for name in names if name not in self._opened]:
            map_concurrently(self.__getitem__, unloaded_names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(name, self._open_table(name))
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table named {name}")
        return self[name]
