"""Sampling and aggregation helpers that produce bounded-size model inputs from a corpus of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

# The hash-based prefilter oversamples by this factor so that the exact cutoff nearly always fills a label's budget.
_OVERSAMPLING_FACTOR = 2.0


def sample_training_data(
    labelled_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a sample of distinct, untruncated ``(label, text)`` examples and the total row count per label.

    The ``max_bytes`` text budget is split equally across labels, and each label may exceed its share by one text.
    Examples are selected in text hash order, so the sample is independent of ids and row order.
    Rows with a null label or with null or empty text are excluded.
    """
    examples = labelled_df.filter("label IS NOT NULL AND text != ''").select(
        "label",
        "text",
        octet_length("text").alias("bytes"),
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    label_stats = (
        examples.groupBy("label")
        .agg(count("*"), F.sum("bytes"), F.min("draw"))
        .collect()
    )
    if not label_stats:
        return examples.select("label", "text"), {}

    label_budget = max_bytes / len(label_stats)
    cutoffs = {
        label: max(_OVERSAMPLING_FACTOR * label_budget / total_bytes, min_draw)
        for label, _, total_bytes, min_draw in label_stats
    }
    cutoff = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))[
        col("label")
    ]
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("draw", "text")
    ) - col("bytes")
    sample = (
        examples.filter(col("draw") <= cutoff)
        .distinct()
        .withColumn("fits", preceding_bytes < label_budget)
    )
    return sample.filter("fits").select("label", "text"), {
        label: row_count for label, row_count, _, _ in sorted(label_stats)
    }


def sum_arrays(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array statistic over all rows, first within each partition, then element-wise in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    result = np.zeros(shape)
    for index, value in sums.collect():
        result.flat[index] = value
    return result
