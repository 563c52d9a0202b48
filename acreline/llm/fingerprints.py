"""Subtractable document fingerprints, implemented as invertible Bloom lookup tables (IBLTs) of paragraphs.

Each distinct paragraph is hashed to a digest, and each digest is inserted into three cells of a table. Subtracting
the tables of two versions cancels their shared digests. The rest are decoded by peeling: a pure cell holds exactly
one digest, and removing that digest from its other cells can make them pure too (Eppstein et al., "What's the
Difference?", 2011). The required table size depends on the size of the diff, not of the document.

All operations are column expressions, so there is no shuffle. A table is stored as a sorted array of non-empty cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from acreline.llm.corpus import prevent_inlining, let, unique_column_name

# Cells per section, with one section per hash function. This size decodes up to about 15 differences.
SECTION_CELLS = 8

_SECTIONS = 3
_GROWTH_FACTOR = 4
_MAX_SECTION_CELLS = 2**60
_CELL_FIELDS = ("cell", "count", "digest", "check")
_DIGESTS_TYPE = "array<struct<digest: long, count: int>>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit hashes of a text's trimmed, non-blank lines. Null text yields an empty array."""
    paragraphs = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(array_remove(paragraphs, ""), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(text: Column, section_cells: int = SECTION_CELLS) -> Column:
    """Encode a text's IBLT as a bounded-size string. Texts with the same set of paragraphs get the same string."""
    return _encode_table(
        _build_table(paragraph_digests(text), lit(section_cells).cast("long")),
        section_cells,
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of the same size without reading the original texts.

    Returns a struct of the sorted ``removed`` and ``added`` digests, the Jaccard similarity of the two paragraph
    sets (``likeness``, 1 if both are empty), and the table size (``cells``). Returns null if the diff is too large
    to decode at this size, either fingerprint is null, or the sizes differ.
    """
    section_cells = substring_index(old, "/", 1).cast("long")
    old_table = _decode_table(old)
    new_table = _decode_table(new)
    insertions = aggregate(
        concat(old_table, new_table)["count"], lit(0), lambda a, b: a + b
    )
    peeled = _peel_table(_subtract_tables(old_table, new_table), section_cells)
    sizes_match = substring_index(old, "/", 1) == substring_index(new, "/", 1)
    return when(
        sizes_match,
        let(
            peeled,
            lambda state: _summarize_diff(state, insertions / _SECTIONS, section_cells),
        ),
    )


def compare_versions(
    versions: DataFrame,
    old_col: str,
    new_col: str,
    result_col: str = "change",
    section_cells: int = SECTION_CELLS,
) -> DataFrame:
    """Add a struct of ``old_fingerprint``, ``new_fingerprint`` and the fields of :func:`compare_fingerprints`.

    The fingerprints are subtracted first. If peeling stalls, both tables are rebuilt at four times the size until
    it succeeds, so every row gets an exact diff regardless of text length.

    Null text is treated as empty, and paragraph order and duplicates are ignored. Rows are processed independently,
    so duplicate rows and empty input need no special handling. An existing ``result_col`` is overwritten; all other
    columns are preserved.
    """
    sketches_col = unique_column_name(versions, f"{result_col.lower()}_sides")
    old = col(sketches_col)[0]
    new = col(sketches_col)[1]

    def build_sketch(digests: Column) -> Column:
        table = _build_table(digests, lit(section_cells).cast("long"))
        return struct(
            digests.alias("digests"),
            _encode_table(table, section_cells).alias("fingerprint"),
        )

    def retry_diff(diff: Column, retry_size: Column) -> Column:
        peeled = _peel_table(
            _subtract_tables(
                _build_table(old["digests"], retry_size),
                _build_table(new["digests"], retry_size),
            ),
            retry_size,
        )
        paragraph_count = size(old["digests"]) + size(new["digests"])
        return coalesce(
            diff,
            let(
                peeled,
                lambda state: _summarize_diff(state, paragraph_count, retry_size),
            ),
        )

    def add_fingerprints(diff: Column) -> Column:
        fields = [
            diff[name].alias(name) for name in ("removed", "added", "likeness", "cells")
        ]
        fingerprints = old["fingerprint"].alias("old_fingerprint"), new[
            "fingerprint"
        ].alias("new_fingerprint")
        return struct(*fingerprints, *fields)

    retry_sizes = [section_cells * _GROWTH_FACTOR]
    while retry_sizes[-1] * _GROWTH_FACTOR <= _MAX_SECTION_CELLS:
        retry_sizes.append(retry_sizes[-1] * _GROWTH_FACTOR)
    initial_diff = compare_fingerprints(old["fingerprint"], new["fingerprint"])
    result = aggregate(
        lit(retry_sizes).cast("array<long>"), initial_diff, retry_diff, add_fingerprints
    )
    sketches = transform(
        array(paragraph_digests(col(old_col)), paragraph_digests(col(new_col))),
        build_sketch,
    )
    return (
        versions.withColumn(sketches_col, prevent_inlining(sketches))
        .withColumn(result_col, prevent_inlining(result))
        .drop(sketches_col)
    )


def _make_cell(cell: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        cell.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _entries(digest: Column, count: Column, section_cells: Column) -> Column:
    """Return the cell entries that insert a digest ``count`` times. Positions are rehashed for each table size."""
    cell_indices = (
        section * section_cells
        + pmod(xxhash64(digest, section_cells, lit(section)), section_cells)
        for section in range(_SECTIONS)
    )
    return array(
        *(_make_cell(index, count, digest, xxhash64(digest)) for index in cell_indices)
    )


def _add_cells(a: Column, b: Column) -> Column:
    return _make_cell(
        a["cell"],
        a["count"] + b["count"],
        *(a[name].bitwiseXOR(b[name]) for name in ("digest", "check")),
    )


def _merge_cells(entries: Column) -> Column:
    """Sort the entries, aggregate them by cell index, and drop cells that cancel out."""

    def aggregate_by_cell(sorted_entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(sorted_entries, index)["cell"].eqNullSafe(
                get(sorted_entries, index - 1)["cell"]
            )

        def merge_range(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                get(sorted_entries, start),
                _add_cells,
            )

        boundaries = F.filter(sequence(lit(0), size(sorted_entries)), is_boundary)
        return let(
            boundaries,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), merge_range
            ),
        )

    return F.filter(
        let(sort_array(entries), aggregate_by_cell),
        lambda cell: (cell["count"] != 0) | (cell["check"] != 0),
    )


def _build_table(digests: Column, section_cells: Column) -> Column:
    return _merge_cells(
        flatten(
            transform(digests, lambda digest: _entries(digest, lit(1), section_cells))
        )
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    negated = transform(
        old,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _merge_cells(concat(new, negated))


def _peel_table(diff_table: Column, section_cells: Column) -> Column:
    """Peel pure cells until none remain. Return a struct of the residual ``table`` and decoded digests (``found``).

    Each successful round permanently empties a cell, so the cell count bounds the number of rounds.
    """

    def make_state(table: Column, decoded: Column, is_stalled: Column) -> Column:
        return struct(
            table.alias("table"), decoded.alias("found"), is_stalled.alias("stuck")
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removals = flatten(
                transform(
                    pure_digests,
                    lambda entry: _entries(
                        entry["digest"], -entry["count"], section_cells
                    ),
                )
            )
            table = _merge_cells(concat(state["table"], removals))
            return make_state(
                table, concat(state["found"], pure_digests), size(pure_digests) == 0
            )

        def extract_pure_digest(cell: Column) -> Column:
            is_pure = (F.abs(cell["count"]) == 1) & (
                cell["check"] == xxhash64(cell["digest"])
            )
            return when(
                is_pure,
                struct(cell["digest"].alias("digest"), cell["count"].alias("count")),
            )

        pure_digests = _distinct_structs(transform(state["table"], extract_pure_digest))
        return when(state["stuck"], state).otherwise(let(pure_digests, remove_digests))

    return let(
        diff_table,
        lambda table: aggregate(
            table, make_state(table, array().cast(_DIGESTS_TYPE), lit(False)), peel
        ),
    )


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate structs and drop nulls. Sorting avoids the pairwise comparisons of ``array_distinct``."""
    return let(
        sort_array(structs),
        lambda sorted_structs: F.filter(
            sorted_structs,
            lambda item, index: ~item.eqNullSafe(get(sorted_structs, index - 1)),
        ),
    )


def _summarize_diff(
    peeled: Column, paragraph_count: Column, section_cells: Column
) -> Column:
    """Build the diff struct, or null if decoding failed. ``paragraph_count`` is the total across both versions."""
    decoded = peeled["found"]
    diff_count = size(peeled["found"])
    summary = struct(
        sort_array(F.filter(decoded, lambda entry: entry["count"] < 0)["digest"]).alias(
            "removed"
        ),
        sort_array(F.filter(decoded, lambda entry: entry["count"] > 0)["digest"]).alias(
            "added"
        ),
        coalesce(
            try_divide(paragraph_count - diff_count, paragraph_count + diff_count),
            lit(1.0),
        ).alias("likeness"),
        (section_cells * _SECTIONS).alias("cells"),
    )
    return when(size(peeled["table"]) == 0, summary)


def _encode_table(table: Column, section_cells: int) -> Column:
    """Serialize a table as ``size/cell:count:digest:check,...`` with decimal values."""
    cells = transform(
        table, lambda cell: concat_ws(":", *(cell[name] for name in _CELL_FIELDS))
    )
    return concat(lit(f"{section_cells}/"), array_join(cells, ","))


def _decode_table(encoded: Column) -> Column:
    cells = array_remove(split(substring_index(encoded, "/", -1), ","), "")
    cell_values = transform(cells, lambda cell: split(cell, ":").cast("array<long>"))
    return transform(
        cell_values,
        lambda fields: _make_cell(
            fields[0], fields[1].cast("int"), fields[2], fields[3]
        ),
    )
