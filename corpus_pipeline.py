"""Build a training mixture from raw documents in five stages: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes the previous stage's output and preserves its columns; the last one adds each document's sampling
rate and copy number. Every stage processes texts of any length without truncation, passes extra columns through
regardless of their names, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from acreline import build_session
from acreline.llm.corpus import (
    configure_arrow_batch_size,
    read_table,
    unique_column_name,
)
from acreline.llm.decontamination import drop_contaminated
from acreline.llm.language import fit_language_model, keep_identified
from acreline.llm.line_dedup import delete_repeated_runs
from acreline.llm.mixing import resample
from acreline.llm.recipes import fit_quality_mixture
from acreline.llm.simhash import drop_trimmed_duplicates
from acreline.sources.workspace import release_materialized, materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents it cannot confidently classify.

    Texts that are null, contain no letters or tie between two languages are dropped. A null ``lang`` only
    excludes a document from training. Duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return keep_identified(docs, fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, update ``n_chars``, and drop documents that become blank.

    Texts that were already null or blank are kept, as are duplicate rows with the same id and text.
    """
    deleted_col = unique_column_name(docs, "deleted_lines")
    has_deletions = size(deleted_col) > 0
    deduped_df = delete_repeated_runs(docs, deleted_col=deleted_col).filter(
        ~has_deletions | col("text").rlike(r"\S")
    )
    return deduped_df.withColumn(
        "n_chars", when(has_deletions, length("text")).otherwise(col("n_chars"))
    ).drop(deleted_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents shortened by line deduplication are also matched on their original text, since they would otherwise no
    longer resemble their near duplicates. Null texts and texts without words form one cluster. All rows with the
    retained id are kept, as are rows with a null id.
    """
    configure_arrow_batch_size(spark)
    return drop_trimmed_duplicates(docs, read_table(spark, sf_dir, "documents"))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to weight sources equally and favour clean text.

    Texts without tokens are dropped. Rows with a null source keep their share, documents with the same source and
    posteriors get the same sampling rate, and duplicate rows are each replicated.
    """
    return resample(
        docs, fit_quality_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory.

    Each stage's output is materialized as Parquet in the shared directory and read back for the next stage. Its
    intermediate tables and input are then deleted, so at most two copies of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
