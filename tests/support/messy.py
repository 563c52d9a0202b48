"""Generate small random tables with many edge cases. All values are synthetic.

Identifiers have low cardinality, which produces key collisions and duplicates. Categorical values vary in case
and trailing whitespace, text includes empty strings, accents and wildcards, and numbers and dates are
boundary values for the business rules.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from acreline.settings.orders import TITLE_LEVELS, WORKFLOW_STEPS

COUNTIES_BY_PREFIX = {
    "42-035-": ("PA", "Clinton"),
    "42-059-": ("PA", "Greene"),
    "42-081-": ("PA", "Lycoming"),
    "54-017-": ("WV", "Doddridge"),
    "54-033-": ("WV", "Harrison"),
    "54-095-": ("WV", "Tyler"),
    "54-103-": ("WV", "Wetzel"),
    "39-067-": ("OH", "Harrison"),
    "39-1119": ("OH", "Monroe"),
    "540": ("WV", "Elsewhere"),
}
LOCAL_NUMBERS = ["1", "12", "21", "é1", "1😀"]
SUFFIXES = ["", "", "", "", "_1", "_2", "_10", "_1 ", " "]
UNITS = [
    "U1",
    "U2",
    "u1",
    "U_",
    "U%",
    "U12",
    "%1",
    "U[1]",
    "U\\1",
    "%",
    "_%2",
    "%[%]%",
    "Ü1",
    "",
]
DATES = [
    "2020-01-01",
    "2020-01-02",
    "2021-12-31",
    "2022-06-30",
    "2022-07-01",
    "2022-12-02",
    "2022-12-03",
    "2023-01-31",
    "2023-05-31",
    "2023-06-01",
    "2024-02-29",
    "2024-03-15",
    "2024-03-16",
    "2025-01-01",
    "2026-05-31",
    "2026-08-31",
]
ACRES = [
    "0",
    "0.00000049",
    "0.0000005",
    "0.25",
    "1",
    "2.99999999",
    "3",
    "4.9999995",
    "5",
    "10",
    "87.125",
    "-1",
]
FRACTIONS = [
    "0",
    "0.00000001",
    "0.125",
    "0.33333333",
    "0.5",
    "0.5001",
    "0.9999",
    "1",
    "1.5",
    "-0.25",
]
MONEY = ["0", "0.05", "-0.50", "900", "1000", "1200.55", "7350.01"]
RECORD_TYPES = [
    "Mineral",
    "Mineral",
    "WI",
    "Royalty",
    "NPRI",
    "Surface",
    "ORRI",
    "Coal",
    "Legacy",
]
ORDER_STATUSES = [
    "Title Ordered",
    "Title Received",
    "Title Received (Not Yet Checked In)",
    "Title Canceled",
    "Final Review Complete - Limited Scope",
    "Needs Ordered",
]
PEOPLE = [
    "Ysen Brannowick",
    "Merrin Oskavel",
    "Orla Venmarrow",
    "Zev Tolmarrin",
    "Nessa Vorlindt",
    "Corvin Ashgrell",
    "Wynna Skellovar",
    "Bo Skellovar",
    "Odo Frennimark (Inactive)",
    "ada Quell",
    "Ada Quell",
    "Émile Roux",
]


class _RandomDataGenerator(random.Random):
    def pick(self, pool: Sequence[Any], null_rate: float = 0.07) -> Any:
        return None if self.random() < null_rate else self.choice(pool)

    def hot(self, pool: Sequence[Any], null_rate: float = 0.07) -> Any:
        return pool[0] if self.random() < 1 / 3 else self.pick(pool, null_rate)

    def named(self, pool: Sequence[str], null_rate: float = 0.07) -> str | None:
        name = self.pick(pool, null_rate)
        return name and self.choice(
            [name, name, name, name.upper(), name.lower(), f"{name}  "]
        )

    def place(self) -> dict[str, str | None]:
        state, county = self.choice(list(COUNTIES_BY_PREFIX.values()))
        return {
            "state": self.pick([state] * 9 + [state.lower()]),
            "county": self.pick([county] * 9 + [f"{county} "]),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    """Generate all twelve tables, enforcing only the source constraints: unique IDs and a few non-null columns."""
    rng = _RandomDataGenerator(seed)
    gis_links = [
        prefix + local_number + suffix
        for prefix in COUNTIES_BY_PREFIX
        for local_number in LOCAL_NUMBERS
        for suffix in SUFFIXES
    ]
    gis_links = [*rng.sample(gis_links, 130), "", "_", "_1"]
    well_uids = [f"W{i}" for i in range(40)]
    well_names = [*(f"Well {i}" for i in range(25)), "well 1", "Åsa 1H", ""]
    dev_runs = ["Run A", "Run B", "run a", "Run, C", ""]
    unit_uids = [*UNITS, *(f"X{i}" for i in range(40))]
    parcel_ids = [f"P{i}" for i in range(170)]
    timestamps = [
        start + timedelta(minutes=minutes, microseconds=microseconds)
        for start in (
            datetime(2020, 12, 31, 23),
            datetime(2021, 3, 14, 1),
            datetime(2022, 12, 2, 23, 15),
        )
        for minutes in range(0, 200, 15)
        for microseconds in (0, 0, 1)
    ]

    def make_well() -> dict:
        return {
            "well_uid": rng.pick(well_uids[:36]),
            "well_name": rng.pick(well_names),
            "well_stage": rng.named(["Lateral"] * 4 + ["Swing", "Abandoned Lateral"]),
            "well_status": rng.named(
                ["1_Planned"] * 5 + ["0_Tentative", "7_Producing", "7xProducing"]
            ),
            "map_drill_date": rng.pick(DATES),
            "map_sales_date": rng.pick(DATES),
            "dev_run": rng.pick(dev_runs, 0.3),
            "clearance_status": rng.named(
                ["0 - Not Started", "1 - In Review", "3 - Clear", "4", " 3", ""]
            ),
            "clearance_run": rng.pick(dev_runs, 0.3),
        }

    def make_well_intersect() -> dict:
        return {
            "well_uid": rng.hot(well_uids),
            "well_name": rng.pick(well_names, 0.2),
            "layer": rng.named(["parcel", "parcel", "buffer", "unit"], 0),
            "well_stage": rng.named(
                ["Lateral", "Swing", "Kickoff", "Tail", "Swing - Abandoned", ""]
            ),
            "gis_link": rng.pick(gis_links[:45]),
            "unit_uid": rng.pick(unit_uids[:30]),
            "intersect_length": rng.pick(["25", "25.00000001", "300", "900"]),
        }

    def make_unit_parcel() -> dict:
        return {
            "unit_uid": rng.hot(unit_uids),
            "unit_name": rng.pick(["North", "north", "South, East", "Église", ""]),
            "unit_status": rng.named(
                ["Planned", "Declared", "Proposed", "Producing", "Non-Producing"]
            ),
            "gis_link": rng.pick(gis_links),
            "percent_in_unit": rng.pick(FRACTIONS),
            "intersect_acreage": rng.pick(ACRES),
            "gross_acre": rng.pick(ACRES),
        }

    def make_milestone() -> dict:
        return {
            "well_uid": rng.hot(well_uids),
            "schedule_name": rng.named(["production", "production", "sandbox"], 0),
            "milestone": rng.named(
                ["Horizontal_Drilling"] * 3 + ["First_Sales"] * 2 + ["First Sales"]
            ),
            "start_date": rng.pick(DATES[2:] + DATES[10:] * 2),
            "dev_run": rng.pick(dev_runs, 0.3),
            "dev_run_start": rng.pick(DATES, 0.3),
        }

    def make_parcel(parcel_id: str) -> dict:
        return {
            "parcel_id": parcel_id,
            "gis_link": rng.pick(gis_links),
            **{
                column: None if value == "Clinton" else value
                for column, value in rng.place().items()
            },
            "gross_acreage": rng.pick(ACRES),
            "post_drilling_acreage": rng.pick(ACRES, 0.7),
        }

    def make_tract(tract_id: int) -> dict:
        return {
            "tract_id": tract_id,
            "tract_name": rng.named(
                ["T1", "T2", "T3", "T4", "T Apportionment", "Apportionment T"]
            ),
            **rng.place(),
            "tract_status": rng.named(["Complete", "Complete", "Curative"]),
            "parcel_ids": rng.pick(
                [
                    [rng.pick(parcel_ids) for _ in range(rng.randrange(4))]
                    * rng.randint(1, 2)
                ]
            ),
        }

    def make_ownership_right(right_id: int) -> dict:
        return {
            "right_id": right_id,
            "tract_id": rng.hot(range(85)),
            "owner_id": rng.hot(range(40)),
            "owner_name": rng.pick(["Ann Oake", "ann oake", "Ánn Oake", ""]),
            "record_type": rng.named(RECORD_TYPES),
            "interest": rng.pick(FRACTIONS),
            "unit_formation": rng.pick([1, 1, 1, 1, 0]),
            "comments": rng.pick(['see "deed",\nbook 2', ""], 0.7),
            "created_by_id": rng.hot(range(34), 0),
            "created_at": rng.pick(timestamps, 0),
        }

    def make_title_order(order_id: int) -> dict:
        return {
            "order_id": order_id,
            "gis_link": rng.hot(gis_links, 0.4),
            "parcel_text": rng.pick(
                [*LOCAL_NUMBERS, "2", "112", "e1", "1_1", "1 ", "😀"]
            ),
            **rng.place(),
            "order_type": rng.named(
                [
                    *TITLE_LEVELS,
                    "Standup Abstract",
                    "Coal Title",
                    "Surface Title",
                    "Report",
                ]
            ),
            "order_status": rng.named(ORDER_STATUSES),
            "quality": rng.pick(["1 - Full", "1B", "2", "4", "", "é"]),
            "certifier": rng.pick(["Firm A", "firm a", "Firm B"]),
            "title_cost": rng.pick(MONEY, 0.3),
            "estimated_cost": rng.pick(MONEY, 0.3),
            "date_ordered": rng.pick(DATES[:10]),
            **{
                column: rng.pick(DATES[:12], 0.35)
                for column in ("due_date", "expected_date", "date_received")
            },
            "date_invoiced": rng.pick(DATES, 0.6),
            "created_at": rng.pick(timestamps, 0),
        }

    def make_workflow(workflow_id: int) -> dict:
        return {
            "workflow_id": workflow_id,
            "gis_link": rng.hot(gis_links),
            "workflow_status": rng.named([*WORKFLOW_STEPS, "Title Complete", "Parked"]),
            "modified_at": rng.pick(timestamps, 0),
        }

    def make_agreement() -> dict:
        return {
            "agreement_number": rng.pick(["A1", "A2"]),
            "gis_link": rng.hot(gis_links),
            "agreement_type": rng.named(["Fee", "Fee", "Fee Surface", "Lease"]),
            "agreement_date": rng.pick(["1902-03-04", *DATES]),
            "acres_gross": rng.pick(ACRES),
            "agreement_status": rng.named(["Active", "Active", "Inactive"]),
            "health_flag": rng.named(["Y", "N"]),
        }

    def make_staff_member(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "user_name": rng.named([PEOPLE[user_id % len(PEOPLE)]]),
            "job_title": rng.named(
                ["Title Analyst", "Title Analyst", "Entitlements Clerk", "Landman"]
            ),
            "contact_status": rng.named(["TRUE", "TRUE", "FALSE", "On Leave"]),
            "reports_to_id": rng.hot(range(33)),
        }

    def make_cost_forecast(forecast_id: int) -> dict:
        return {
            "forecast_id": forecast_id,
            "plan_year": rng.pick(range(2021, 2027)),
            **rng.place(),
            "forecast_status": rng.named(["Active"] * 4 + ["Draft"]),
            "plan_action": rng.named(
                [
                    "Order SUTO",
                    "Order SUAB",
                    "Convert to SUTO",
                    "Order Targeted Scope",
                    "Fix",
                ]
            ),
            "unit_cost": rng.pick(MONEY),
        }

    return {
        "wells": rng.with_copies([make_well() for _ in range(70)]),
        "well_intersects": rng.with_copies([make_well_intersect() for _ in range(400)]),
        "unit_parcels": rng.with_copies([make_unit_parcel() for _ in range(250)]),
        "milestones": rng.with_copies([make_milestone() for _ in range(200)]),
        "parcels": [make_parcel(parcel_id) for parcel_id in parcel_ids[:160]],
        "tracts": [make_tract(i) for i in range(80)],
        "ownership_rights": rng.with_copies(
            [make_ownership_right(i) for i in range(900)]
        ),
        "title_orders": [make_title_order(i) for i in rng.sample(range(1000), 300)],
        "parcel_workflow": [make_workflow(i) for i in rng.sample(range(1000), 150)],
        "agreements": rng.with_copies([make_agreement() for _ in range(120)]),
        "staff": [make_staff_member(i) for i in range(30)],
        "cost_forecasts": [make_cost_forecast(i) for i in range(900)],
    }
