"""Title order types, statuses and workflow steps."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Title levels, strongest first.
OPINION = 1
ABSTRACT = 2
TARGETED_SCOPE = 3
NO_TITLE = 4

# Maps each order type to the title level it provides; unlisted types provide none.
TITLE_LEVELS = {
    "Certified": OPINION,
    "Bringdown-Certified": OPINION,
    "Standup Title Opinion": OPINION,
    "Revision": OPINION,
    "Upgrade": OPINION,
    "SUTO Revision": OPINION,
    "Standup Abstract": ABSTRACT,
    "Abstract": ABSTRACT,
    "Bringdown-Abstract": ABSTRACT,
    "Targeted Scope Revision": ABSTRACT,
    "Standup Abstract Revision": ABSTRACT,
    "Targeted Scope Abstract": TARGETED_SCOPE,
    "Limited Scope-Abstract": TARGETED_SCOPE,
    "Quarter - SUTO": TARGETED_SCOPE,
}

# The steps of the title workflow, from least to most advanced.
WORKFLOW_STEPS = (
    "Needs Inventoried",
    "Requires Analyst Evaluation",
    "In Ordering Queue",
    "Waiting on Vendor",
    "Waiting on Heirship",
    "Pending Review",
    "In Progress",
    "Pending GIS Update",
    "Review Delayed",
    "Title Complete",
)


@dataclass(frozen=True)
class OrderRules:
    """Rules for matching orders to parcels, assigning title levels and deriving dates."""

    title_levels: Mapping[str, int] = field(default_factory=TITLE_LEVELS.copy)
    # Order types unrelated to oil and gas title.
    unrelated_types: tuple[str, ...] = ("Coal Title", "Surface Title")

    # Order statuses.
    ordered_status: str = "Title Ordered"
    received_statuses: tuple[str, ...] = (
        "Title Received",
        "Title Received (Not Yet Checked In)",
    )
    settled_statuses: tuple[str, ...] = ("Final Review Complete - Limited Scope",)
    canceled_status: str = "Title Canceled"

    # An invoice is expected ``payment_days`` after delivery, and is no longer expected after ``invoice_wait_days``.
    payment_days: int = 45
    invoice_wait_days: int = 180
    # Orders placed on or before this date are too old to use in price estimates.
    history_after: date = date(2020, 1, 1)
    # Percentile of historical lead times for similar orders, used to decide how early to place an order.
    lead_time_percent: int = 90
    # Models are trained on orders placed before this date and score the rest.
    training_cutoff: date = date(2022, 7, 1)

    # Counties where a missing parcel number is not reconstructed from the county and the free-text parcel field.
    unrepaired_counties: tuple[str, ...] = ("Clinton", "Tyler", "Monroe")
    latest_order_unrepaired_counties: tuple[str, ...] = (
        "Clinton",
        "Doddridge",
        "Tyler",
        "Monroe",
    )
    # County names that match only when the state also matches.
    ambiguous_counties: tuple[str, ...] = ("Doddridge", "Harrison")

    workflow_steps: tuple[str, ...] = WORKFLOW_STEPS
    # Steps that reopen a parcel and therefore take precedence even over a completed title.
    reopening_steps: tuple[str, ...] = ("Requires Analyst Evaluation",)
    heirship_step: str = "Waiting on Heirship"
