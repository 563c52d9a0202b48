"""The file stream reader and the base class for live tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acreline.session import ROCKSDB_STATE_CONFIG
from acreline.settings import DEFAULTS, Settings
from acreline.sources import files
from acreline.sources.schemas import SCHEMAS, validate_schema, create_empty_df
from acreline.sources.tables import Tables, table_path


def read_source_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema, validating the schema of existing files."""
    path = table_path(data_dir, name)
    try:
        validate_schema(name, spark.read.parquet(path).schema)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so convert a single file path to a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, without overriding existing session config."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable(ABC):
    """A persisted result that is updated incrementally from one streaming source; all other inputs are static.

    The checkpoint and output tables are stored in ``<output_dir>/<name>``. On restart, Spark replays the
    uncommitted batch from the same files and state. Batch writes are idempotent, so no rows are lost or
    double-counted.
    """

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        tables: Tables,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.folder = f"{output_dir}/{self.name}"
        self.tables = tables
        self.settings = settings

    def updates(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. An aggregation here emits only the groups updated by each batch."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`updates` to the output tables. Must be idempotent.

        An aggregation commits its state only when its batch is consumed, and Spark skips one side of a join if the
        other is empty. An aggregated batch must therefore be materialized before it is joined.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches written so far."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # AQE is disabled in a stateful query's session. The union rebinds the batch to this table's session.
            self.store(
                create_empty_df(self.spark, batch_df.schema).union(batch_df), batch_id
            )

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.updates(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(source_df).awaitTermination()
        if not files.list_child_names(self.spark, f"{self.folder}/checkpoint/commits"):
            # No data has arrived yet. Initialize the tables with an empty batch whose ID precedes the first real one.
            self.store(
                self.updates(create_empty_df(self.spark, source_df.schema)), batch_id=-1
            )
        return self.read()
