"""Detect credentials in documents using regex patterns and assignments to sensitive variable names."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from acreline.llm.assignments import score_literals
from acreline.llm.corpus import sanitize_utf8

# Regex-based kinds, followed by lexer-based kinds. This order breaks ties between spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "propagated")
MIN_SCORE = 0.5

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 12
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "target": pa.string(),
    "score": pa.float64(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


def secret_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return the secrets in the full text as an array of ``kind, start, end, target, score`` structs.

    Spans are sorted by start, then kind. Offsets are zero-based code point positions with an exclusive end.
    Null or empty text yields an empty array.

    - ``assign``: a keyword such as ``password``, followed by ``=`` or ``:`` and a value of at least 12 characters.
    - ``access``: a cloud access key ID of at least 18 characters.
    - ``hex``: at least 16 lowercase hexadecimal digits.
    - ``literal``: a literal assigned to a sensitive name, with a score of at least ``min_score``.
    - ``propagated``: the same as ``literal``, but assigned indirectly through other constants.

    Spans of different kinds may overlap. Only the last two kinds have a ``target`` name and a ``score``. A literal
    assigned to multiple names is reported once, with the highest-scoring name.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(value.as_py(), min_score) for value in texts], _SPANS_TYPE
        )

    return find_secrets_udf(sanitize_utf8(text))


def scan_secrets(
    docs_df: DataFrame,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's ID and its :func:`secret_spans` as ``secrets``, without a shuffle.

    Null and duplicate IDs are preserved. Other columns are ignored, and empty input yields empty output.
    """
    return docs_df.select(
        id_col, secret_spans(col(text_col), min_score).alias("secrets")
    )


def find_secrets(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int, str | None, float | None]]:
    """Find the secrets in a single string. See :func:`secret_spans` for the output format."""
    spans = [
        (kind, *match.span(), None, None) for kind, match in _iter_pattern_matches(text)
    ]
    best_by_span = {
        (item.start, item.end): item
        for item in sorted(score_literals(text), key=lambda item: item.score)
    }
    spans += [
        ("propagated" if is_propagated else "literal", start, end, target, score)
        for start, end, target, score, is_propagated in best_by_span.values()
        if score >= min_score
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    yield from (
        ("assign", match)
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_CHARS
    )
    for kind, pattern in _TOKEN_PATTERNS.items():
        yield from ((kind, match) for match in pattern.finditer(text))
