"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest
context in which it was observed, plus an escape cost for each longer context (method C, with exclusions).
Counts are frozen during scoring, and the predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from acreline.llm.corpus import sanitize_utf8
from acreline.llm.fitting import sample_training_data

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16_000_000

_CHUNK_BYTES = 1 << 18
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# One level of a context tree: sorted n-grams (a context plus the next byte), their code lengths in bits,
# sorted contexts, and their escape costs in bits.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, built by :func:`fit_language_model`."""

    languages: Sequence[str]
    prior_bits: np.ndarray
    trees: Broadcast
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased texts' exact code lengths in bits, indexed [text, language], and their byte counts."""
        bits = np.zeros((len(texts), len(self.languages)))
        byte_counts = np.zeros(len(texts))
        for row_indices, lengths, ngrams in _iter_ngram_chunks(texts, self.order):
            unique_ngrams, inverse_indices = _sorted_distinct(ngrams)
            offsets = np.cumsum(lengths) - lengths
            np.add.at(byte_counts, row_indices, lengths)
            for language_index, tree in enumerate(self.trees.value):
                np.add.at(
                    bits[:, language_index],
                    row_indices,
                    np.add.reduceat(
                        _ngram_code_lengths(tree, unique_ngrams).take(inverse_indices),
                        offsets,
                    ),
                )
        return bits, byte_counts

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

        Texts are scored without truncation. Null texts, texts with no letters, and all texts scored by an empty
        model yield ``und`` with score 0 and null ``bits_per_byte``. Ties are broken by ascending language name.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_batch(texts: pa.Array) -> pa.Array:
            bits, byte_counts = self.code_lengths(texts)
            total_bits = bits + self.prior_bits
            is_empty = byte_counts == 0
            best_indices = total_bits.argmin(axis=1)
            posterior = 1 / np.exp2(
                total_bits.min(axis=1, keepdims=True) - total_bits
            ).sum(axis=1)
            columns = {
                "lang_pred": pa.array(
                    np.where(
                        is_empty, UNDETERMINED, np.array(self.languages)[best_indices]
                    )
                ),
                "score": pa.array(np.where(is_empty, 0.0, posterior)),
                "bits_per_byte": pa.array(
                    bits[np.arange(len(best_indices)), best_indices]
                    / np.maximum(byte_counts, 1),
                    mask=is_empty,
                ),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        return predict_batch(sanitize_utf8(when(_has_letter(text), text)))


def fit_language_model(
    labelled_df: DataFrame,
    order: int = ORDER,
    sample_bytes: int = SAMPLE_BYTES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on rows that have both a language and a text.

    The trees are trained on a ``sample_bytes`` sample of complete, distinct texts, split equally across
    languages, which bounds the size of the broadcast model. Priors are computed from all rows.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    sample_df, row_counts = sample_training_data(
        labelled_df.select(
            col(lang_col).cast("string").alias("label"), col(text_col).alias("text")
        ),
        sample_bytes,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for _, _, ngrams in _iter_ngram_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(counts)),
                            "gram": unique_ngrams,
                            "seen": counts,
                        }
                    )

    partial_counts_df = sample_df.withColumn("text", sanitize_utf8("text")).mapInArrow(
        count_ngrams, "label string, gram long, seen long"
    )
    ngram_counts = (
        partial_counts_df.groupBy("label", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    language_tables = (
        ngram_counts.filter(pc.field("label") == language) for language in row_counts
    )
    trees = [
        _build_context_tree(table["gram"].to_numpy(), table["seen"].to_numpy(), order)
        for table in language_tables
    ]
    prior_counts = np.array(list(row_counts.values()), dtype=float)
    broadcast_trees = labelled_df.sparkSession.sparkContext.broadcast(trees)
    return LanguageModel(
        list(row_counts),
        -np.log2(prior_counts / prior_counts.sum()),
        broadcast_trees,
        order,
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and the :meth:`LanguageModel.predict` fields for each input row.

    Predictions depend only on the text, so null or duplicate ids are allowed. Empty input gives empty output.
    """
    return docs_df.select(
        id_col, model.predict(col(text_col)).alias("prediction")
    ).select(id_col, "prediction.*")


def keep_identified(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows confidently identified as one of the model's languages, preserving all columns.

    A row is dropped if its text is null or has no letters, if no language reaches ``min_score``, or if the best
    language exceeds ``max_bits_per_byte``; 8 bits per byte means no compression, as with an unknown script.
    An empty model drops only texts with no letters.
    """
    if not model.languages:
        return docs_df.filter(_has_letter(col(text_col)))
    prediction = model.predict(col(text_col))
    return docs_df.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of n-grams, each packing one byte with the ``order`` bytes before it.

    A chunk covers one or more text segments and holds their row indices, lengths and concatenated n-grams.
    Each text is left-padded with spaces.
    """
    row_indices, pieces, chunk_size = [], [], 0
    for row_index, text in enumerate(texts):
        padded_bytes = b" " * order + text.as_py().lower().encode()
        for start in range(0, len(padded_bytes) - order, _CHUNK_BYTES):
            row_indices.append(row_index)
            pieces.append(padded_bytes[start : start + order + _CHUNK_BYTES])
            chunk_size += len(pieces[-1])
            if chunk_size >= _CHUNK_BYTES:
                yield row_indices, *_pack_ngrams(pieces, order)
                row_indices, pieces, chunk_size = [], [], 0
    if pieces:
        yield row_indices, *_pack_ngrams(pieces, order)


def _pack_ngrams(pieces: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    uint64_windows = [
        np.ndarray(len(piece) - order, ">u8", piece + bytes(7), strides=1)
        for piece in pieces
    ]
    ngrams = np.concatenate(uint64_windows, dtype=np.uint64) >> 8 * (7 - order)
    return np.array([len(piece) - order for piece in pieces]), ngrams.view(np.int64)


def _sorted_distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams, sorted for faster tree lookups, and the index of each input n-gram among them."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ngrams, ranks.take(encoded.indices.to_numpy())


def _build_context_tree(
    max_order_ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build the context tree levels for one language, starting from the empty context.

    After an escape, bytes observed in the longer context are ruled out and excluded from the shorter one's total.
    With frozen counts this adjustment is constant, so it is precomputed as part of the escape cost.
    """
    levels, parent_stats = [], None
    for depth in range(order + 1):
        ngrams, ngram_indices = np.unique(
            _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
        )
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        ngram_counts = np.bincount(ngram_indices, counts)
        distinct_symbol_counts = np.bincount(context_indices)
        totals = np.bincount(context_indices, ngram_counts) + distinct_symbol_counts
        if parent_stats is None:
            backoff_factor = 1 / (256 - distinct_symbol_counts)
        else:
            parent_ngrams, parent_counts, parent_contexts, parent_level_totals = (
                parent_stats
            )
            excluded_counts = np.bincount(
                context_indices,
                parent_counts[
                    np.searchsorted(parent_ngrams, _last_bytes(ngrams, depth))
                ],
            )
            parent_totals = parent_level_totals[
                np.searchsorted(parent_contexts, _last_bytes(contexts, depth - 1))
            ]
            backoff_factor = parent_totals / (parent_totals - excluded_counts)
        levels.append(
            (
                ngrams,
                -np.log2(ngram_counts / totals[context_indices]),
                contexts,
                -np.log2(distinct_symbol_counts / totals * backoff_factor),
            )
        )
        parent_stats = ngrams, ngram_counts, contexts, totals
    return levels


def _ngram_code_lengths(tree: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, backing off to shorter contexts until one matches."""
    bits = np.zeros(len(ngrams))
    pending_indices = np.arange(len(ngrams))
    for depth, (known_ngrams, symbol_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = _last_bytes(ngrams[pending_indices], depth + 1)
        match_indices, ngram_found = _search_sorted(known_ngrams, suffixes)
        bits[pending_indices[ngram_found]] += symbol_bits[match_indices]
        pending_indices = pending_indices[~ngram_found]
        match_indices, context_found = _search_sorted(
            contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending_indices[context_found]] += escape_bits[match_indices]
    return bits


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in ``sorted_values`` and a mask of which queries were found."""
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    is_found = sorted_values[indices] == queries
    return indices[is_found], is_found
