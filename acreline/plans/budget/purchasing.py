"""Fund a shard of wells from multiple years' budgets within a single task. Amounts are integer cents."""

import heapq
import operator
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import pandas as pd

# Remaining funds per year.
FundsByYear = Mapping[int, int]

# Assigning orders to years is bin packing, so an unbounded search may not finish in practice. A well whose search
# reaches this step limit (a few seconds) stays unfunded and is reported as undecided.
SEARCH_STEPS = 2_000_000

FITS = "fits"
DOES_NOT_FIT = "does not fit"
UNDECIDED = "undecided"


def assign_payment_years(
    prices: Iterable[int], due_year: int, funds_by_year: FundsByYear
) -> tuple[str, list[int]]:
    """Return whether the prices fit the funds through ``due_year`` and, if so, a year for each, highest price first.

    The depth-first search fills the latest year first, preserving earlier funds for wells that are due sooner.
    Equal prices are interchangeable, and a branch is pruned if a year would leave more unspent than the total slack.
    """
    price_counts = dict(sorted(Counter(prices).items(), reverse=True))
    distinct_prices = list(price_counts)
    years = sorted((year for year in funds_by_year if year <= due_year), reverse=True)
    slack = sum(funds_by_year[year] for year in years) - sum(
        price * count for price, count in price_counts.items()
    )
    stack = [(-1, len(distinct_prices), tuple(price_counts.values()), 0, slack, ())]
    visited = set()
    for _ in range(SEARCH_STEPS):
        if not stack:
            return DOES_NOT_FIT, []
        year_idx, price_idx, unpaid_counts, capacity, slack, payments = stack.pop()
        if not any(unpaid_counts):
            return FITS, [
                year for _, year, count in sorted(payments) for _ in range(count)
            ]
        if (
            capacity
            - sum(
                map(
                    operator.mul, distinct_prices[price_idx:], unpaid_counts[price_idx:]
                )
            )
            > slack
        ):
            continue
        if price_idx < len(distinct_prices):
            price, max_count = distinct_prices[price_idx], unpaid_counts[price_idx]
            for count in (
                range(min(max_count, capacity // price) + 1) if price else [max_count]
            ):
                next_counts = (
                    *unpaid_counts[:price_idx],
                    max_count - count,
                    *unpaid_counts[price_idx + 1 :],
                )
                payment = (price_idx, years[year_idx], count)
                stack.append(
                    (
                        year_idx,
                        price_idx + 1,
                        next_counts,
                        capacity - count * price,
                        slack,
                        (*payments, payment),
                    )
                )
        elif year_idx + 1 < len(years) and (year_idx, unpaid_counts) not in visited:
            visited.add((year_idx, unpaid_counts))
            stack.append(
                (
                    year_idx + 1,
                    0,
                    unpaid_counts,
                    funds_by_year[years[year_idx + 1]],
                    slack - capacity,
                    payments,
                )
            )
    return UNDECIDED, []


def fund_wells_greedily(
    needs: pd.DataFrame, funds_by_year: FundsByYear
) -> pd.DataFrame:
    """Fund orders one well at a time, always choosing the well with the lowest remaining allocated cost.

    ``needs`` has ``well_uid, due_year, parcel_number, cents`` and ``part``, the well's share of that price.
    Unaffordable wells are skipped. Returns ``parcel_number, cents, funding_year``.
    """
    due_years = dict(zip(needs["well_uid"], needs["due_year"].tolist()))
    prices = dict(zip(needs["parcel_number"], needs["cents"].tolist()))
    open_shares = defaultdict(dict)
    wells_by_parcel = defaultdict(list)
    for well, parcel, cost_share in zip(
        needs["well_uid"], needs["parcel_number"], needs["part"].tolist()
    ):
        open_shares[well][parcel] = cost_share
        wells_by_parcel[parcel].append(well)

    remaining_funds = dict(funds_by_year)
    funding_years = {}
    allocated_costs = {
        well: sum(shares.values()) for well, shares in open_shares.items()
    }
    heap = sorted((cost, well) for well, cost in allocated_costs.items())
    while heap:
        cost, well = heapq.heappop(heap)
        if cost != allocated_costs[well]:
            continue
        parcels = sorted(
            open_shares[well], key=lambda parcel: (-prices[parcel], parcel)
        )
        for parcel, year in zip(
            parcels,
            assign_payment_years(
                map(prices.get, parcels), due_years[well], remaining_funds
            )[1],
        ):
            if parcel in funding_years:
                remaining_funds[funding_years[parcel]] += prices[parcel]
            funding_years[parcel] = year
            remaining_funds[year] -= prices[parcel]
            for affected_well in wells_by_parcel[parcel]:
                if (
                    due_years[affected_well] >= year
                    and parcel in open_shares[affected_well]
                ):
                    allocated_costs[affected_well] -= open_shares[affected_well].pop(
                        parcel
                    )
                    heapq.heappush(
                        heap, (allocated_costs[affected_well], affected_well)
                    )
    rows = [(parcel, prices[parcel], year) for parcel, year in funding_years.items()]
    return pd.DataFrame(rows, columns=["parcel_number", "cents", "funding_year"])
