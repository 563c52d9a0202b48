"""Business rules defined as frozen dataclasses, which jobs compile into Spark expressions.

Override a rule with ``dataclasses.replace`` or from a JSON file with :meth:`Settings.from_json`.
"""

import json
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from acreline.settings.budget import BudgetRules, FundingRules
from acreline.settings.land import LandRules
from acreline.settings.orders import OrderRules
from acreline.settings.overrides import apply_overrides
from acreline.settings.ownership import OwnershipRules
from acreline.settings.reviews import ReviewRules
from acreline.settings.staff import StaffRules


def moment(when: datetime | str) -> datetime:
    """Resolve an as-of timestamp from a datetime, an ISO 8601 string, or ``"now"`` (the current local time)."""
    if isinstance(when, datetime):
        return when
    return datetime.now() if when == "now" else datetime.fromisoformat(when)


@dataclass(frozen=True)
class Settings:
    """All job inputs other than the source tables. Query plans use ``as_of`` instead of the system clock."""

    as_of: datetime = datetime(2023, 6, 1)
    # Number of previous versions of a stored report that a running application retains for active readers.
    keep_replaced: int = 0
    land: LandRules = LandRules()
    ownership: OwnershipRules = OwnershipRules()
    staff: StaffRules = StaffRules()
    reviews: ReviewRules = ReviewRules()
    orders: OrderRules = OrderRules()
    budget: BudgetRules = BudgetRules()
    funding: FundingRules = FundingRules()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must have no time zone, like the timestamps in the source tables"
            )

    @classmethod
    def from_json(cls, path: str | Path) -> "Settings":
        """Return the default settings with overrides from a JSON file applied."""
        return apply_overrides(
            cls(), json.loads(Path(path).read_text(encoding="utf-8"))
        )


DEFAULTS = Settings()
