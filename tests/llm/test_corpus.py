"""Test row replication, and that texts reach Python untruncated in size-limited Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_distinct, explode, lit

from acreline.llm.corpus import BATCH_BYTES, replicate_rows, configure_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_replicate_rows_numbers_copies_consecutively_across_blocks(spark):
    replicated_df = replicate_rows(spark.range(1, 200_001, 199_999), col("id"), "copy")
    stats_df = replicated_df.groupBy("id").agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted(stats_df.collect()) == [
        (1, 1, 1, 1, 1),
        (200_000, 200_000, 200_000, 1, 200_000),
    ]


def test_arrow_batch_ends_after_text_that_reaches_byte_limit(spark):
    @arrow_udf("array<long>")
    def get_offsets_and_sizes(texts: pa.Array) -> pa.Array:
        sizes = [len(text.as_py()) for text in texts]
        return pa.array(
            [[sum(sizes[:index]), size] for index, size in enumerate(sizes)]
        )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    sizes = [BATCH_BYTES // 10] * 25 + [2 * BATCH_BYTES, 1]
    texts_df = (
        session.range(1)
        .select(explode(lit(sizes)).alias("size"))
        .selectExpr("repeat('x', size) AS text")
    )
    offsets, actual_sizes = zip(
        *(row[0] for row in texts_df.select(get_offsets_and_sizes("text")).collect())
    )
    assert list(actual_sizes) == sizes and 0 < max(offsets) <= BATCH_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000000")
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000000"
