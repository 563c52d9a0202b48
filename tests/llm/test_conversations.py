"""Test conversation repair against an exhaustive search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from acreline.llm import conversations
from acreline.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from acreline.llm.role_grammar import ACCEPT, EditCosts, RoleParser
from acreline.sources.workspace import materialized
from tests.llm.support import create_df, sorted_rows, with_extra_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_edit_script(
    rows: list[tuple[str, str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the cheapest edit script that makes ``(role, text, fault)`` rows valid, breaking ties by audit string."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, position, repaired_turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired_turns
        if not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        edits = [
            (costs.insert, "I", 0, ((new_role, ""),))
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            edits.append((costs.delete, "D", 1, ()))
            if fault in "-t":
                truncation_cost = costs.truncated * (fault == "t")
                edits += [
                    (costs.rerole + truncation_cost, "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
                edits.append((truncation_cost, "K", 1, ((role, text),)))
        for edit_cost, edit_code, num_consumed, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + num_consumed,
                    repaired_turns + added_turns,
                ),
            )


def reference_reports(turns: list[tuple]) -> list[tuple]:
    turns_by_conv_id, reports = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    for conv_id, conv_turns in turns_by_conv_id.items():
        rows = []
        for _, _, role, text in sorted(conv_turns):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            is_duplicate = any(row[:2] == (role, text) for row in rows)
            rows.append(
                (
                    role,
                    text,
                    (
                        "b"
                        if not last_char
                        else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
                    ),
                )
            )
        turn_numbers = {turn for has_number, turn, _, _ in conv_turns if has_number}
        num_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        num_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, repaired_turns = find_min_cost_edit_script(rows)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        fault_counts = (sum(row[2] == fault for row in rows) for fault in "bdt")
        reports.append(
            (
                conv_id,
                num_missing,
                *fault_counts,
                num_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return reports


def random_turns(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n\v",
        "Same.",
        "Same.",
        "\N{NO-BREAK SPACE}",
        "{}",
        "{}.",
        "{}é!",
        "{}? \t",
        "{}.",
    ]
    turn_numbers = [None, *range(-2, 2 * num_turns)]
    rows = [
        (rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(num_turns)
    ]
    return [
        (conv_id, turn, role, text and text.format(rng.randrange(num_turns)))
        for turn, role, text in rows
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=1, insert=1, truncated=0)]
)
def test_parser_finds_min_cost_script_for_all_short_conversations(costs):
    parser = RoleParser(costs)
    role_fault_pairs = [*product("suax", "-t"), ("u", "b")]
    for rows in (
        rows for size in range(5) for rows in product(role_fault_pairs, repeat=size)
    ):
        parse = parser.parses(
            "".join(role for role, _ in rows), "".join(fault for _, fault in rows)
        )[ACCEPT]
        cost, audit, repaired_turns = find_min_cost_edit_script(
            [(role, "", fault) for role, fault in rows], costs
        )
        assert parse[:3] == (
            cost,
            audit,
            "".join(role[0] for role, _ in repaired_turns),
        )


@pytest.mark.parametrize(
    "segment_bytes", [conversations.SEGMENT_BYTES, 2500], ids=["whole", "cut"]
)
def test_repair_report_matches_reference_for_malformed_conversations(
    spark, segment_bytes
):
    rng = random.Random(11)
    turns = [
        row
        for conv_id in [None, *range(300)]
        for row in random_turns(rng, conv_id, rng.randint(1, 8))
    ]
    turns += [
        turns[20],
        (400, 0, "user", "long " * 300_000 + "?"),
        (400, 1, "assistant", "Yes."),
    ]
    turns_df = with_extra_columns(
        create_df(spark, TURN_SCHEMA, turns),
        "conversation",
        "segment",
        "rows",
        "bytes",
        "cost",
    )
    report_df = build_repair_report(
        repair_conversations(turns_df, segment_bytes=segment_bytes)
    )
    assert sorted_rows(report_df.collect()) == sorted_rows(reference_reports(turns))


def test_large_conversation_repair_is_independent_of_segment_size(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_SEGMENTS_PER_CHAIN", 16)
    turns_df = create_df(
        spark,
        TURN_SCHEMA,
        random_turns(random.Random(3), 1, 1500) + [(1, 7, "user", "Again.")] * 500,
    )
    segments_df = materialized(repair_conversations(turns_df, segment_bytes=10_000))
    assert max(len(row.roles) for row in segments_df.collect()) == 10
    assert (
        build_repair_report(segments_df).collect()
        == build_repair_report(repair_conversations(turns_df)).collect()
    )


def test_repaired_turns_include_edit_operation(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("tool", "So"),
    ]
    turns_df = create_df(
        spark,
        "chat string, n int, who string, words string",
        [("c", n, *row) for n, row in enumerate(messages)],
    )
    segments_df = repair_conversations(
        turns_df, id_col="chat", turn_col="n", role_col="who", text_col="words"
    )
    assert [row[3:] for row in sorted(get_repaired_turns(segments_df).collect())] == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello.", "K"),
        (2, "user", "Why?", "K"),
        (4, "assistant", "So", "R"),
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(create_df(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
