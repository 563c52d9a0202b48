"""Queries that run each corpus operator with its default settings over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from acreline.llm.corpus import read_table
from acreline.llm.decontamination import build_contamination_report
from acreline.llm.html_text import extract_main_text
from acreline.llm.language import fit_language_model, identify_languages
from acreline.llm.line_dedup import delete_repeated_runs
from acreline.llm.manifest import Manifest, verify_documents
from acreline.llm.quality import fit_quality_rules, quality_verdict, text_statistics
from acreline.llm.recipes import CRAWL_POLICY, QUALITY_WEIGHTS, fit_quality_mixture
from acreline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from acreline.llm.simhash import find_near_duplicate_groups
from acreline.llm.url_filter import classify_urls
from acreline.operators.joins import skew_join
from acreline.sources.workspace import materialized


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were deleted."""
    deduplicated = delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumns(
        {
            "n_chars": length("text").cast("long"),
            "n_deleted_lines": size("deleted_lines").cast("long"),
        }
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), CRAWL_POLICY)
    return classified.withColumns(
        {score_col: F.round(score_col, 6) for score_col in ("trust", "distrust")}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts and a digest of the pattern-based matches only."""
    findings = scan_secrets(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate in the training mixture, and sampled copy count."""
    mixture = fit_quality_mixture(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    posteriors = (
        F.round(coalesce(col("posteriors")[domain], lit(0.0)), 6).alias(f"p_{domain}")
        for domain in QUALITY_WEIGHTS
    )
    return mixture.rates.select(
        col("doc.id").alias("doc_id"),
        "source",
        "n_tokens",
        *posteriors,
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = materialized(
        docs.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    rules = fit_quality_rules(
        skew_join(doc_stats, labels, "doc_id"), col("statistics"), col("quality") == 1
    )
    count_cols = (
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    verdicts = doc_stats.withColumn(
        "verdict", quality_verdict(col("statistics"), rules)
    )
    return verdicts.select("doc_id", *count_cols, "verdict.*")


def manifest_audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each document against a manifest, returning a digest of its Merkle proof instead of the full proof."""
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    digest = sha2(sibling_hashes, 256).alias("proof_sha256")
    results = verify_documents(manifest, docs)
    return results.select(
        manifest.fields[0], "leaf", "subroot", "root", digest, "folded_root", "verified"
    )
