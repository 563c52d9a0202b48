"""Allocate each lot's reviews among a team's analysts. This is the only sequential step of review assignment."""

import bisect
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd

# A booking assigns an analyst ``reviews`` reviews from the lot starting at ``first_position``.
# ``turn`` is the booking's index in the analyst's on-time or late queue.
BOOKINGS_SCHEMA = "category string, first_position long, user_id long, reviews long, punctual boolean, turn long"
# Tolerance for floating-point summation error, in workdays.
TOLERANCE = 1e-7

# An analyst's last review is reassigned if a teammate would finish it more than this many workdays earlier.
_LEVEL_DAYS = 5
_MIN_REVIEW_SIZE = 1e-9

# Maps a number of workdays to each analyst's cumulative capacity over those days.
_CapacityFn = Callable[[int], np.ndarray]


def share_lots(lots: pd.DataFrame, analysts: pd.DataFrame) -> pd.DataFrame:
    """Return one track's bookings as :data:`BOOKINGS_SCHEMA` rows.

    Late reviews are assigned, oldest first, to the analyst who would finish them earliest.
    """
    columns = ["category", "first_position", "user_id", "reviews", "punctual", "turn"]
    if lots.empty or analysts.empty:
        return pd.DataFrame([], columns=columns)
    lots, analysts = lots.sort_values(
        ["due_day", "workdays"], ignore_index=True
    ), analysts.sort_values("user_id")
    capacity_fn = _build_capacity_fn(analysts["stretches"])
    sizes = lots["workdays"].clip(lower=_MIN_REVIEW_SIZE).to_numpy()
    queues = [([], []) for _ in range(len(analysts))]
    loads = np.zeros(len(analysts))

    def add_bookings(lot: int, allocation: np.ndarray, punctual: bool) -> None:
        for analyst in np.flatnonzero(allocation):
            queues[analyst][punctual].append((lot, allocation[analyst]))
            loads[analyst] += allocation[analyst] * sizes[lot]

    on_time_allocations = _allocate_on_time_reviews(lots, sizes, capacity_fn)
    for lot, allocation in enumerate(on_time_allocations):
        add_bookings(lot, allocation, punctual=True)
    for lot in np.flatnonzero(
        late_reviews := lots["reviews"].to_numpy() - on_time_allocations.sum(axis=1)
    ):
        add_bookings(
            lot,
            _allocate_earliest_finish(
                capacity_fn, loads, sizes[lot], late_reviews[lot]
            ),
            punctual=False,
        )

    analyst = balanced_count = 0
    while balanced_count < len(queues):
        late_reviews, on_time_reviews = queues[analyst]
        punctual = bool(
            on_time_reviews
            and loads[analyst]
            <= capacity_fn(lots["due_day"][on_time_reviews[-1][0]])[analyst] + TOLERANCE
        )
        tail_queue = on_time_reviews if punctual else late_reviews
        cutoff_day = (
            tail_queue
            and _find_earliest_finish_day(
                capacity_fn, loads, sizes[tail_queue[-1][0]], 1
            )
            + _LEVEL_DAYS
        )
        if tail_queue and loads[analyst] > capacity_fn(cutoff_day)[analyst] + TOLERANCE:
            (lot, count), balanced_count = tail_queue.pop(), 0
            loads[analyst] -= count * sizes[lot]
            add_bookings(
                lot,
                _allocate_earliest_finish(capacity_fn, loads, sizes[lot], count),
                punctual,
            )
        else:
            analyst, balanced_count = (analyst + 1) % len(queues), balanced_count + 1

    category = lots["category"][0]
    first_positions = lots["first_position"].tolist()
    rows = [
        (category, first_positions[lot], user_id, count, bool(punctual), queue_index)
        for user_id, analyst_queues in zip(analysts["user_id"], queues)
        for punctual, queue in enumerate(analyst_queues)
        for queue_index, (lot, count) in enumerate(queue)
    ]
    return pd.DataFrame(rows, columns=columns)


def _build_capacity_fn(calendars: pd.Series) -> _CapacityFn:
    calendar_arrays = [
        np.array(
            [
                (interval["day"], interval["rate"], interval["before"])
                for interval in calendar
            ]
        )
        for calendar in calendars
    ]
    boundary_days = np.unique(
        np.concatenate([array[:, 0] for array in calendar_arrays])
    )
    intervals = np.stack(
        [
            array[np.searchsorted(array[:, 0], boundary_days, "right") - 1]
            for array in calendar_arrays
        ],
        axis=2,
    )

    def get_capacity(day: int) -> np.ndarray:
        start_day, rate, prior_capacity = intervals[
            boundary_days.searchsorted(max(day, 0), "right") - 1
        ]
        return prior_capacity + (max(day, 0) - start_day) * rate

    return get_capacity


def _allocate_on_time_reviews(
    lots: pd.DataFrame, sizes: np.ndarray, capacity_fn: _CapacityFn
) -> np.ndarray:
    """Return a [lot, analyst] matrix of on-time review counts.

    Admitted reviews are allocated first, then any others that fit. If some remain unallocated, tighter
    bin-packing strategies are tried.
    """
    due_days, deadline_indices = np.unique(lots["due_day"], return_inverse=True)
    admitted_counts = lots["admitted"].to_numpy()
    eligible_counts = (lots["reviews"] * (lots["due_day"] > 0)).to_numpy()
    shortest_first = np.argsort(sizes, kind="stable")
    best_allocations = None
    for order, allocate in product(
        [np.lexsort((-sizes, deadline_indices)), shortest_first[::-1]],
        [_allocate_worst_fit, _allocate_best_fit],
    ):
        slack = np.array([capacity_fn(day) for day in due_days])
        allocations = np.zeros((len(lots), slack.shape[1]), np.int64)
        for lot, target_count in [
            *zip(order, admitted_counts[order]),
            *zip(shortest_first, eligible_counts[shortest_first]),
        ]:
            if (unallocated := target_count - allocations[lot].sum()) > 0:
                allocation = allocate(
                    slack[deadline_indices[lot] :].min(axis=0), sizes[lot], unallocated
                )
                allocations[lot] += allocation
                slack[deadline_indices[lot] :] -= allocation * sizes[lot]
        best_allocations = (
            allocations
            if best_allocations is None or allocations.sum() > best_allocations.sum()
            else best_allocations
        )
        if best_allocations.sum() == eligible_counts.sum():
            break
    return best_allocations


def _count_fitting_reviews(room: np.ndarray, size: float, count: int) -> np.ndarray:
    return ((room + TOLERANCE) // size).clip(0, count).astype(np.int64)


def _allocate_in_order(limits: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    allocation = np.zeros_like(limits)
    allocation[order] = np.diff(limits[order].cumsum().clip(max=count), prepend=0)
    return allocation


def _allocate_best_fit(room: np.ndarray, size: float, count: int) -> np.ndarray:
    return _allocate_in_order(
        _count_fitting_reviews(room, size, count),
        np.argsort(room, kind="stable"),
        count,
    )


def _allocate_worst_fit(room: np.ndarray, size: float, count: int) -> np.ndarray:
    order = np.argsort(-room, kind="stable")
    target_slack = max(
        ((room[order].cumsum() - count * size) / np.arange(1, len(room) + 1)).max(), 0
    )
    allocation = _allocate_in_order(
        _count_fitting_reviews(room - target_slack, size, count), order, count
    )
    remaining_capacity = room - allocation * size
    return allocation + _allocate_in_order(
        _count_fitting_reviews(remaining_capacity, size, 1),
        np.argsort(-remaining_capacity, kind="stable"),
        count - allocation.sum(),
    )


def _find_earliest_finish_day(
    capacity_fn: _CapacityFn, loads: np.ndarray, size: float, count: int
) -> int:
    return bisect.bisect_left(
        range(1 << 32),
        count,
        key=lambda day: _count_fitting_reviews(
            capacity_fn(day) - loads, size, count
        ).sum(),
    )


def _allocate_earliest_finish(
    capacity_fn: _CapacityFn, loads: np.ndarray, size: float, count: int
) -> np.ndarray:
    finish_day = _find_earliest_finish_day(capacity_fn, loads, size, count)
    early_allocation = _count_fitting_reviews(
        capacity_fn(finish_day - 1) - loads, size, count
    ) * (finish_day > 0)
    return early_allocation + _allocate_best_fit(
        capacity_fn(finish_day) - loads - early_allocation * size,
        size,
        count - early_allocation.sum(),
    )
