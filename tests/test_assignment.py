"""Tests that review assignment produces a feasible, balanced and near-optimal schedule."""

import bisect
import heapq
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest

from acreline.plans.reviews.assignment import assign_reviews
from tests.support.compare import index_by_key
from tests.support.tables import arrow_table

TODAY = date(2023, 6, 1)
FIRST_MONDAY = date(2023, 6, 5)
WORKDAYS = [
    FIRST_MONDAY + timedelta(weeks=week, days=day)
    for week in range(1000)
    for day in range(5)
]
REVIEW_SCHEMA = (
    "category string, parcel_number string, ooc_review_date date, workdays double"
)


def friday(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week, days=4)


def assign_and_validate(spark, reviews, team_size, periods=()):
    """Assign ``(deadline, workdays)`` reviews to a team, validate the schedule, and return rows in input order."""
    rows = [("TIL", f"{number:05}", *review) for number, review in enumerate(reviews)]
    reviews_df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    analysts_df = spark.range(team_size).selectExpr(
        "'TIL' AS category", "id AS user_id"
    )
    columns = ("user_id", "from_date", "to_date", "work_share")
    availability = arrow_table(
        "staff_availability", [dict(zip(columns, period)) for period in periods]
    )
    assigned = index_by_key(
        assign_reviews(
            reviews_df, analysts_df, TODAY, spark.createDataFrame(availability)
        ),
        "parcel_number",
    )
    assert len(assigned) == len(reviews)
    if team_size:
        assert_feasible_schedule(assigned.values(), availability.to_pylist())
    return [assigned[number] for number in sorted(assigned)]


def assert_feasible_schedule(assigned, periods) -> None:
    """Check each queue against daily capacity. No teammate may be able to finish its last review 15+ days sooner."""
    queues = defaultdict(list)
    cumulative_capacity = {}
    for row in sorted(assigned, key=lambda row: row.work_order):
        queues[row.category, row.user_id].append(row)
    complete_periods = [
        period
        for period in periods
        if None not in map(period.get, ("from_date", "to_date", "work_share"))
    ]
    for _, user in queues:
        shares = [1.0] * len(WORKDAYS)
        for period in (
            period
            for period in complete_periods
            if period["user_id"] == user and 0 <= period["work_share"] <= 1
        ):
            days = slice(
                bisect.bisect_left(WORKDAYS, period["from_date"]),
                bisect.bisect(WORKDAYS, period["to_date"]),
            )
            shares[days] = [
                min(share, float(period["work_share"])) for share in shares[days]
            ]
        cumulative_capacity[user] = list(accumulate(shares))

    def get_finish_date(user: int, workload: float) -> date:
        return WORKDAYS[bisect.bisect_left(cumulative_capacity[user], workload - 1e-6)]

    loads = {
        analyst: sum(row.workdays for row in queue) for analyst, queue in queues.items()
    }
    for (category, user), queue in queues.items():
        assert [row.work_order for row in queue] == list(range(1, len(queue) + 1))
        for row, workload in zip(queue, accumulate(row.workdays for row in queue)):
            assert row.finish_date == get_finish_date(
                user, workload
            ) and row.on_time == (row.finish_date <= row.ooc_review_date)
            assert row.week_start == row.finish_date - timedelta(
                row.finish_date.weekday()
            )
        reassigned_dates = (
            get_finish_date(peer, load + queue[-1].workdays)
            for (peer_category, peer), load in loads.items()
            if peer_category == category
        )
        assert queue[-1].finish_date - min(reassigned_dates) <= timedelta(14)


def max_on_time_reviews(reviews, capacity_until) -> int:
    """Return the single-worker optimum (Moore-Hodgson): schedule by deadline, dropping the longest on overrun."""
    scheduled_heap, used_days = [], 0.0
    for deadline, workdays in sorted(reviews):
        heapq.heappush(scheduled_heap, -workdays)
        used_days += workdays
        if used_days > capacity_until(deadline) + 1e-9:
            used_days += heapq.heappop(scheduled_heap)
    return len(scheduled_heap)


def test_overloaded_team_on_time_count_is_near_optimal(spark):
    rng = random.Random(13)
    reviews = [
        (friday(rng.randint(-3, 30)), rng.choice([0.22, 0.37, 0.66, 1.06, 2.03]))
        for _ in range(3000)
    ]
    assigned = assign_and_validate(spark, reviews, team_size=6)
    upper_bound = max_on_time_reviews(
        reviews, lambda deadline: 30 * ((deadline - friday(0)).days // 7 + 1)
    )
    assert sum(row.on_time for row in assigned) >= 0.995 * upper_bound
    loads = [
        sum(row.workdays for row in assigned if row.user_id == user)
        for user in range(6)
    ]
    assert max(loads) <= 1.05 * min(loads)


def test_small_teams_closely_match_exhaustive_search(spark):
    rng = random.Random(17)
    rows = []
    teams = []
    optimal_counts = {}
    for case in map(str, range(150)):
        team_size = rng.randint(1, 3)
        reviews = [(rng.randint(1, 7), rng.randint(1, 5)) for _ in range(9 - team_size)]
        optimal_counts[case] = max(
            sum(
                max_on_time_reviews(
                    [r for r, a in zip(reviews, assignees) if a == user], int
                )
                for user in range(team_size)
            )
            for assignees in product(range(team_size), repeat=len(reviews))
        )
        rows += [
            (case, str(n), WORKDAYS[due_day - 1], float(workdays))
            for n, (due_day, workdays) in enumerate(reviews)
        ]
        teams += [(case, user) for user in range(team_size)]
    analysts_df = spark.createDataFrame(teams, "category string, user_id long")
    assigned = assign_reviews(
        spark.createDataFrame(rows, REVIEW_SCHEMA), analysts_df, TODAY
    ).collect()
    assert_feasible_schedule(assigned, [])
    on_time_counts = Counter(row.category for row in assigned if row.on_time)
    shortfalls = Counter(
        optimal_counts[case] - on_time_counts[case] for case in optimal_counts
    )
    assert set(shortfalls) <= {0, 1} and shortfalls[1] <= 3


@pytest.mark.parametrize(
    ("reviews", "team_size"),
    [
        ([(friday(0), float(days)) for days in (1, 2, 3, 4)], 2),
        ([(date(2023, 6, 8), 0.1), (FIRST_MONDAY, 1.0), (date(2023, 6, 11), 3.9)], 1),
        ([(friday(9), 2.6)] * 19, 1),
    ],
    ids=["sizes pair up", "due within the first week", "work runs over weekends"],
)
def test_meets_all_deadlines_at_full_capacity(spark, reviews, team_size):
    assert all(row.on_time for row in assign_and_validate(spark, reviews, team_size))


def test_balances_load_and_starts_backlog_immediately(spark):
    assigned = assign_and_validate(
        spark, [(friday(9), 1.0)] * 36 + [(TODAY, 2.5)] * 4, team_size=2
    )
    assert [row.on_time for row in assigned] == [True] * 36 + [False] * 4
    assert [
        sum(row.workdays for row in assigned if row.user_id == user) for user in (0, 1)
    ] == [23, 23]
    assert {row.week_start for row in assigned[36:]} == {FIRST_MONDAY}


def test_long_absence_does_not_delay_last_review(spark):
    assigned = assign_and_validate(
        spark,
        [(friday(200), 1.5)] * 12,
        team_size=2,
        periods=[(0, "2023-06-07", "2023-06-30", 0)],
    )
    assert max(row.finish_date for row in assigned) <= friday(4)


def test_prioritizes_several_short_reviews_over_one_long_review(spark):
    assigned = assign_and_validate(
        spark, [(friday(0), 4.0), *[(friday(1), 2.5)] * 4], team_size=1
    )
    assert [row.on_time for row in assigned] == [False, True, True, True, True]


def test_long_overdue_reviews_do_not_delay_others(spark):
    reviews = [
        (friday(9), 12.0),
        (friday(9), 0.0),
        (friday(0), 6.0),
        (TODAY, 50.0),
        (TODAY, 50.0),
        (TODAY, 1.0),
    ]
    assert [
        row.on_time for row in assign_and_validate(spark, reviews, team_size=1)
    ] == [True, True, False, False, False, False]


def test_absences_and_part_time_reduce_capacity(spark):
    periods = [
        (0, "2023-05-01", "2023-06-30", 0),
        (1, "2023-06-14", "2023-06-14", -1),
        (1, "2023-06-05", "2023-06-12", "0.5"),
        (1, "2023-06-05", "2023-06-06", 0),
        (1, "2023-06-13", "2023-06-13", 7),
        (1, "2023-06-20", "2023-06-01", 0),
        (1, "2023-06-01", None, 0),
    ]
    (row,) = assign_and_validate(
        spark, [(date(2023, 6, 14), 3.5)], team_size=2, periods=periods
    )
    assert (row.user_id, row.week_start, row.finish_date) == (
        1,
        date(2023, 6, 12),
        date(2023, 6, 14),
    )


def test_reviews_stay_unassigned_when_category_has_no_analysts(spark):
    (row,) = assign_and_validate(spark, [(friday(3), 1.0)], team_size=0)
    assert row[4:] == (None, None, None, None, False)
