"""Minimum-cost repair of conversation role sequences, using generalised LR (GLR) parsing (Tomita, 1986).

    conversation -> (empty) | exchanges | system exchanges
    exchanges    -> user assistant | exchanges user assistant

Every edit forks the parse, and all forks share one graph-structured stack. In this grammar, forks with the same top
state accept the same continuations, so only the lowest-cost one is kept. Ties go to the smallest audit string.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Single-character codes for roles, faults and edit operations.
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
UNKNOWN_ROLE = "x"
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
# Roles that an edit can assign.
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# The grammar's LR(0) automaton: state transitions, and the (nonterminal, length) reduction for each reducing state.
START, ACCEPT = 0, 8
_GOTO_TABLE = {
    0: {SYSTEM: 1, USER: 2, "exchanges": 4, "conversation": 8},
    1: {USER: 2, "exchanges": 5},
    2: {ASSISTANT: 3},
    4: {USER: 6},
    5: {USER: 6},
    6: {ASSISTANT: 7},
}
_REDUCTIONS = {
    0: ("conversation", 0),
    3: ("exchanges", 2),
    4: ("conversation", 1),
    5: ("conversation", 2),
    7: ("exchanges", 3),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; a ``truncated`` row incurs a penalty unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )


class SegmentPath(NamedTuple):
    """A path through consecutive conversation segments: its cost and the parser state at each boundary."""

    cost: int
    states: Sequence[int]


class _Node:
    """A node in the graph-structured stack. Stacks with a common prefix share its nodes."""

    def __init__(self, state: int, parent: "_Node | None") -> None:
        self.state, self.below = state, parent
        self._above: dict[int, _Node] = {}

    def pushed(self, symbol: str) -> "_Node":
        state = _GOTO_TABLE[self.state][symbol]
        return self._above.setdefault(state, _Node(state, self))

    @cached_property
    def forks(self) -> list["_Node"]:
        """This node and every stack top reachable from it by reductions."""
        if self.state not in _REDUCTIONS:
            return [self]
        (symbol, length), ancestor = _REDUCTIONS[self.state], self
        for _ in range(length):
            ancestor = ancestor.below
        return [self, *ancestor.pushed(symbol).forks]

    @cached_property
    def shifts(self) -> list[tuple[str, "_Node"]]:
        """Each role that can be shifted next, paired with the resulting stack top."""
        roles = (SYSTEM, USER, ASSISTANT)
        return [
            (role, fork.pushed(role))
            for fork in self.forks
            for role in roles
            if role in _GOTO_TABLE.get(fork.state, ())
        ]


class ParseCandidate(NamedTuple):
    """An active parse: its total cost, audit string of edit codes, repaired roles and stack top."""

    cost: int
    audit: str
    roles: str
    top: _Node


class RoleParser:
    """Repairs a sequence of rows encoded as two equal-length strings: role codes and fault codes."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._stacks = {START: _Node(START, None)}
        pending = [self._stacks[START]]
        while pending:
            for _, top in pending.pop().shifts:
                if top.state not in self._stacks:
                    self._stacks[top.state] = top
                    pending.append(top)

    def parses(
        self, roles: str, faults: str, start_state: int = START, closes: bool = True
    ) -> dict[int, ParseCandidate]:
        """Return the best parse from ``start_state`` to each state, or only to ``ACCEPT`` if the rows end a conversation."""
        active_parses = {
            start_state: ParseCandidate(0, "", "", self._stacks[start_state])
        }
        for role, fault in zip(roles, faults):
            active_parses = _merge_parses(
                fork
                for parse in self._with_insertions(active_parses)
                for fork in self._edits(parse, role, fault)
            )
        if not closes:
            return active_parses
        reduced = (
            parse._replace(top=top)
            for parse in self._with_insertions(active_parses)
            for top in parse.top.forks
        )
        return _merge_parses(parse for parse in reduced if parse.top.state == ACCEPT)

    def passages(self, roles: str, faults: str, closes: bool) -> list[SegmentPath]:
        """Return the best path through one segment for each pair of start and end states, sorted by audit string."""
        paths = [
            (parse.audit, SegmentPath(parse.cost, (start_state, end_state)))
            for start_state in self._stacks
            for end_state, parse in self.parses(
                roles, faults, start_state, closes
            ).items()
        ]
        return [path for _, path in sorted(paths)]

    def _edits(
        self, parse: ParseCandidate, role: str, fault: str
    ) -> Iterator[ParseCandidate]:
        cost, audit, roles, top = parse
        yield ParseCandidate(cost + self._costs.delete, audit + DELETE, roles, top)
        if fault in (SOUND, TRUNCATED):
            cost += self._costs.truncated * (fault == TRUNCATED)
            for expected_role, next_top in top.shifts:
                if expected_role == role:
                    yield ParseCandidate(cost, audit + KEEP, roles + role, next_top)
                elif expected_role in ROLE_NAMES:
                    yield ParseCandidate(
                        cost + self._costs.rerole,
                        audit + REROLE,
                        roles + expected_role,
                        next_top,
                    )

    def _with_insertions(
        self, active_parses: dict[int, ParseCandidate]
    ) -> list[ParseCandidate]:
        best_by_state = dict(active_parses)
        pending = list(active_parses.values())
        while pending:
            cost, audit, roles, top = pending.pop()
            for role, next_top in top.shifts:
                candidate = ParseCandidate(
                    cost + self._costs.insert, audit + INSERT, roles + role, next_top
                )
                if role in ROLE_NAMES and _update_best_parse(best_by_state, candidate):
                    pending.append(candidate)
        return list(best_by_state.values())


def chained(segments: Sequence[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Combine the :meth:`RoleParser.passages` results of consecutive segments into the best paths through all of them.

    An insertion belongs to the segment of the following row, so no audit string of a segment is a prefix of another.
    Comparing per-segment ranks is therefore equivalent to comparing the concatenated audit strings.
    """
    best_paths = {
        (states[0], states[0]): (0, (), (states[0],)) for _, states in segments[0]
    }
    for segment_paths in segments:
        extended_paths = (
            (
                cost + segment_path.cost,
                (*ranks, rank),
                (*states, segment_path.states[-1]),
            )
            for cost, ranks, states in best_paths.values()
            for rank, segment_path in enumerate(segment_paths)
            if segment_path.states[0] == states[-1]
        )
        best_paths = {
            (path[2][0], path[2][-1]): path
            for path in sorted(extended_paths, reverse=True)
        }
    return [
        SegmentPath(cost, states)
        for cost, _, states in sorted(best_paths.values(), key=lambda path: path[1])
    ]


def _merge_parses(parses: Iterable[ParseCandidate]) -> dict[int, ParseCandidate]:
    best_by_state: dict[int, ParseCandidate] = {}
    for parse in parses:
        _update_best_parse(best_by_state, parse)
    return best_by_state


def _update_best_parse(
    best_by_state: dict[int, ParseCandidate], parse: ParseCandidate
) -> bool:
    """Store ``parse`` if it is the best so far for its top state, and return whether it was stored."""
    current_best = best_by_state.get(parse.top.state)
    if is_better := current_best is None or parse[:2] < current_best[:2]:
        best_by_state[parse.top.state] = parse
    return is_better
