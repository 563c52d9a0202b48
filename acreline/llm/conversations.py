"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Conversations are processed in segments of bounded size, and nearly all fit in one. Longer conversations are split,
each segment is parsed from every state, and the minimum-cost path through all segments determines their entry and
exit states. The result does not depend on the split points. The parser only receives role and fault codes.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from acreline.functions.numbers import integer_divide
from acreline.llm import role_grammar as grammar
from acreline.llm.corpus import prevent_inlining, let
from acreline.llm.role_grammar import EditCosts, SegmentPath, RoleParser, chained
from acreline.operators.joins import lookup_join, skew_join
from acreline.operators.running import with_running_aggregates
from acreline.sources.workspace import materialized

SEGMENT_BYTES = 4 << 20
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Fixed overhead added to each row's size, which also bounds the number of rows per segment.
_ROW_OVERHEAD_BYTES = 1 << 10
_SEGMENTS_PER_CHAIN = 64
_SEGMENT_KEYS = ["conversation", "segment"]
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_REPORTS_PER_BATCH = 1000
_PATHS_TYPE = pa.list_(pa.struct({"cost": pa.int64(), "states": pa.list_(pa.int32())}))
_STEPS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "new_role": pa.string(), "row": pa.int32()})
)
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": _STEPS_TYPE}
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = SEGMENT_BYTES,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return repaired conversation segments for :func:`get_repaired_turns` and :func:`build_repair_report`.

    Rows are ordered by turn (nulls first), role and text. Each row gets the first fault that applies: blank,
    duplicate (same role and text as an earlier row), or truncated (does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate rows are deleted. The rest are kept, relabelled or deleted, and empty turns are inserted,
    to minimize the total edit cost. Ties go to the repair whose audit string sorts first.

    Null or empty text is blank, and texts of any length are read in full. Roles are identified by their first
    letter, and null or unknown roles cannot be kept. Repeated rows are duplicates. All rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    rows_df = turns_df.select(
        struct(col(id_col).alias("id")).alias("conversation"),
        col(turn_col).cast("long").alias("turn"),
        coalesce(role_col, lit("")).alias("role"),
        coalesce(text_col, lit("")).alias("text"),
    )
    sizes_df = rows_df.groupBy("conversation").agg(F.sum(_row_bytes()).alias("bytes"))
    oversized_df = materialized(sizes_df.filter(col("bytes") > segment_bytes))
    (max_bytes,) = oversized_df.agg(F.max("bytes")).first()
    if max_bytes is None:
        return _repair_segments(_build_single_segments(rows_df), costs)
    segments_df = _split_into_segments(
        lookup_join(rows_df, oversized_df, "conversation", "inner"), segment_bytes
    )
    paths_df = segments_df.select(
        *_SEGMENT_KEYS, _compute_segment_paths(costs).alias("passages")
    )
    resolved_df = segments_df.join(
        _resolve_boundary_states(paths_df, math.ceil(max_bytes / segment_bytes)),
        _SEGMENT_KEYS,
    ).drop("closes")
    return _repair_segments(
        _build_single_segments(
            lookup_join(rows_df, oversized_df, "conversation", "left_anti")
        ).unionByName(resolved_df),
        costs,
    )


def get_repaired_turns(segments_df: DataFrame) -> DataFrame:
    """Return the repaired turns as ``conv_id, segment, place, turn, role, text, edit``.

    ``segment`` and ``place`` define the order. ``turn`` is the original turn number, or null for an inserted row.
    """
    exploded_df = segments_df.select(
        "conv_id", "segment", posexplode("turns").alias("place", "row")
    )
    return exploded_df.select("conv_id", "segment", "place", "row.*")


def build_repair_report(segments_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its ``conv_id``, fault counts, and repair ``cost`` and ``audit``.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role
    transitions between adjacent rows. ``audit`` lists the edit codes in order, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. The digest must be computed sequentially, so the segments of a split
    conversation are streamed through it in order. The text of single-segment conversations is not shuffled.
    """
    lines = transform("turns", lambda row: concat(row["role"], lit(":"), row["text"]))
    transcript = array_join(lines, "\n").cast("binary")
    segment_reports_df = segments_df.withColumns(
        {
            "repaired_sha256": when(col("is_whole"), sha2(transcript, 256)),
            "transcript": when(~col("is_whole"), transcript),
        }
    ).drop("turns", "is_whole")
    schema = segment_reports_df.select(
        "conv_id", *COUNTS, "audit", "repaired_sha256"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _merge_segment_reports(group)
            for _, group in groupby(sorted_rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        segment_reports_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(merge_reports, schema)
    )


def _row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _collect_sorted_rows() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text"))).alias("rows")


def _digest(role: Column, text: Column) -> Column:
    return sha2(concat_ws(":", octet_length(role), role, text), 256)


def _build_single_segments(rows_df: DataFrame) -> DataFrame:
    segments_df = rows_df.groupBy("conversation").agg(_collect_sorted_rows())
    boundary_cols = {
        "segment": lit(0).cast("long"),
        "entry": lit(grammar.START),
        "exit": lit(grammar.ACCEPT),
    }
    return _with_role_and_fault_codes(segments_df, said_before=array()).withColumns(
        boundary_cols
    )


def _split_into_segments(rows_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Split oversized conversations into segments. Each row must include its conversation's total ``bytes``."""
    # Identical rows can go in any order, and adding the partition id lets the sort distribute large runs of them.
    order_cols = ["turn", "role", "text", "split"]
    salted_df = rows_df.withColumn("split", spark_partition_id())
    running_df = with_running_aggregates(
        salted_df, {"through": ("sum", _row_bytes())}, order_cols, ["conversation"]
    )
    assigned_df = running_df.withColumn(
        "segment", integer_divide(col("through") - _row_bytes(), lit(segment_bytes))
    )
    segments_df = materialized(
        assigned_df.groupBy(*_SEGMENT_KEYS).agg(
            _collect_sorted_rows(), expr("any(through = bytes) AS closes")
        )
    )

    digests_df = segments_df.select(
        *_SEGMENT_KEYS, explode(array_distinct(_digests())).alias("digest")
    )
    first_seen_df = digests_df.groupBy("conversation", "digest").agg(
        F.min("segment").alias("first")
    )
    duplicates_df = skew_join(
        digests_df, first_seen_df, ["conversation", "digest"]
    ).filter("segment > first")
    prior_digests_df = duplicates_df.groupBy(*_SEGMENT_KEYS).agg(
        collect_list("digest").alias("repeats")
    )
    return _with_role_and_fault_codes(
        segments_df.join(prior_digests_df, _SEGMENT_KEYS, "left"),
        coalesce("repeats", array()),
    ).drop("repeats")


def _digests() -> Column:
    return transform("rows", lambda row: _digest(row["role"], row["text"]))


def _with_role_and_fault_codes(
    segments_df: DataFrame, said_before: Column
) -> DataFrame:
    """Add ``roles`` and ``faults``, each with one code per row. ``said_before`` holds digests from earlier segments."""

    def encode_role(row: Column) -> Column:
        initial = substring(row["role"], 1, 1)
        is_known = initial.isin(grammar.SYSTEM, grammar.USER, grammar.ASSISTANT)
        return when(is_known, initial).otherwise(grammar.UNKNOWN_ROLE)

    def encode_faults(digests: Column) -> Column:
        def classify_row(row: Column, index: Column) -> Column:
            last_char = substring(rtrim(row["text"], lit(" \t\n\v\f\r")), -1, 1)
            position = size(said_before) + index
            return (
                when(last_char == "", grammar.BLANK)
                .when(
                    array_position(digests, digests[position]) <= position,
                    grammar.DUPLICATE,
                )
                .when(last_char.isin(*".!?"), grammar.SOUND)
                .otherwise(grammar.TRUNCATED)
            )

        return array_join(transform("rows", classify_row), "")

    with_roles_df = segments_df.withColumn(
        "roles", array_join(transform("rows", encode_role), "")
    )
    return with_roles_df.withColumn(
        "faults", prevent_inlining(let(concat(said_before, _digests()), encode_faults))
    )


def _compute_segment_paths(costs: EditCosts) -> Column:
    @arrow_udf(from_arrow_type(_PATHS_TYPE))
    def compute_paths(roles: pa.Array, faults: pa.Array, is_last: pa.Array) -> pa.Array:
        find_paths = cache(RoleParser(costs).passages)
        return pa.array(
            map(find_paths, roles.to_pylist(), faults.to_pylist(), is_last.to_pylist()),
            _PATHS_TYPE,
        )

    return compute_paths("roles", "faults", "closes")


def _resolve_boundary_states(segments_df: DataFrame, max_segments: int) -> DataFrame:
    """Return each segment's ``entry`` and ``exit`` state on its conversation's minimum-cost path.

    Adjacent segments are merged recursively into chains, so each task handles only a few at a time.
    """
    if max_segments == 1:
        return segments_df.select(
            *_SEGMENT_KEYS,
            lit(grammar.START).alias("entry"),
            lit(grammar.ACCEPT).alias("exit"),
        )

    @arrow_udf(from_arrow_type(_PATHS_TYPE))
    def merge_paths(chains: pa.Array) -> pa.Array:
        paths_by_chain = (
            [[SegmentPath(**path) for path in paths] for paths in chain.as_py()]
            for chain in chains
        )
        return pa.array(map(chained, paths_by_chain), _PATHS_TYPE)

    chain_id = integer_divide(col("segment"), lit(_SEGMENTS_PER_CHAIN)).alias("segment")
    sorted_segments = sort_array(collect_list(struct("segment", "passages"))).alias(
        "links"
    )
    grouped_df = segments_df.groupBy("conversation", chain_id).agg(sorted_segments)
    chains_df = materialized(
        grouped_df.select(
            *_SEGMENT_KEYS,
            expr("links.segment AS members"),
            merge_paths("links.passages").alias("passages"),
        )
    )
    resolved_df = chains_df.join(
        _resolve_boundary_states(
            chains_df, math.ceil(max_segments / _SEGMENTS_PER_CHAIN)
        ),
        _SEGMENT_KEYS,
    )
    states_expr = "filter(passages, way -> way.states[0] = entry AND element_at(way.states, -1) = exit)[0].states AS states"
    members_df = resolved_df.selectExpr(
        "conversation", states_expr, "members"
    ).selectExpr("*", "posexplode(members) AS (n, segment)")
    return members_df.selectExpr(
        *_SEGMENT_KEYS, "states[n] AS entry", "states[n + 1] AS exit"
    )


def _repair_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def compute_repairs(
        roles: pa.Array, faults: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        parser = RoleParser(costs)
        inputs = list(
            zip(*(column.to_pylist() for column in (roles, faults, entries, exits)))
        )
        repairs_by_input = {
            args: _repair_segment(parser, *args) for args in set(inputs)
        }
        return pa.array(map(repairs_by_input.get, inputs), _REPAIR_TYPE)

    def build_turn(step: Column) -> Column:
        row = get("rows", step["row"])
        role = coalesce(step["new_role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def count_matches(codes_col: str, pattern: str) -> Column:
        return regexp_count(codes_col, lit(pattern)).cast("long")

    first_turn = array_min("rows.turn")
    last_turn = array_max("rows.turn")
    return segments_df.withColumn(
        "repair", compute_repairs("roles", "faults", "entry", "exit")
    ).select(
        col("conversation.id").alias("conv_id"),
        "segment",
        ((col("segment") == 0) & (col("exit") == grammar.ACCEPT)).alias("is_whole"),
        zeroifnull(
            last_turn
            - first_turn
            + 1
            - size(array_distinct(array_compact("rows.turn")))
        ).alias("gaps"),
        count_matches("faults", grammar.BLANK).alias("blank"),
        count_matches("faults", grammar.DUPLICATE).alias("duplicate"),
        count_matches("faults", grammar.TRUNCATED).alias("truncated"),
        count_matches("roles", f"(?!{'|'.join(_VALID_ROLE_TRANSITIONS)}).(?=.)").alias(
            "illegal"
        ),
        "repair.cost",
        "repair.audit",
        "roles",
        first_turn.alias("first_turn"),
        last_turn.alias("last_turn"),
        transform("repair.steps", build_turn).alias("turns"),
    )


def _repair_segment(
    parser: RoleParser, roles: str, faults: str, entry: int, exit_state: int
) -> tuple[int, str, list[tuple]]:
    """Return a segment's cost, audit string, and an (edit, new role if any, source row) tuple per output row."""
    parse = parser.parses(roles, faults, entry, closes=exit_state == grammar.ACCEPT)[
        exit_state
    ]
    source_indices = iter(range(len(roles)))
    edits = [
        (edit, None if edit == grammar.INSERT else next(source_indices))
        for edit in parse.audit
    ]
    output_rows = zip(
        ((edit, index) for edit, index in edits if edit != grammar.DELETE), parse.roles
    )
    steps = [
        (edit, None if edit == grammar.KEEP else grammar.ROLE_NAMES[role], index)
        for (edit, index), role in output_rows
    ]
    return parse.cost, parse.audit, steps


def _merge_segment_reports(segments: Iterator[dict]) -> dict:
    """Merge one conversation's segment reports, including gaps and invalid transitions at segment boundaries."""
    previous = next(segments)
    if previous["repaired_sha256"]:
        return previous
    report, audits = dict(previous), [previous["audit"]]
    digest = hashlib.sha256(previous["transcript"])
    has_content = bool(previous["transcript"])
    for segment in segments:
        report |= {name: report[name] + segment[name] for name in COUNTS}
        report["illegal"] += (
            previous["roles"][-1] + segment["roles"][0] not in _VALID_ROLE_TRANSITIONS
        )
        if previous["last_turn"] is not None:
            report["gaps"] += max(segment["first_turn"] - previous["last_turn"] - 1, 0)
        if segment["transcript"]:
            digest.update(b"\n" * has_content + segment["transcript"])
            has_content = True
        audits.append(segment["audit"])
        previous = segment
    return report | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
