"""Settings for the two ownership reviews: TIL before first sales and WBCO before drilling."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from acreline.settings.land import DEVELOPED_STATUSES, WellScope

TIL = "TIL"
WBCO = "WBCO"
CATEGORIES = (TIL, WBCO)

# Reviews exclude tentative wells in addition to developed ones.
UNREVIEWED_STATUSES = ("0_Tentative", *DEVELOPED_STATUSES)


@dataclass(frozen=True)
class LeadTime:
    """The interval by which a deadline precedes its milestone."""

    months: int = 0
    days: int = 0


@dataclass(frozen=True)
class ReviewTrack:
    """Settings specific to one review track. Both tracks use the same query plan."""

    milestone: str
    team: str
    scope: WellScope
    review_lead: LeadTime
    target_lead: LeadTime
    evaluation_lead: LeadTime = LeadTime(months=36)
    # If true, include only wells with an open clearance and take the development run from that clearance.
    by_clearance: bool = False


@dataclass(frozen=True)
class ReviewRules:
    """Both review tracks, the work calendar and fallbacks for missing values in the combined table."""

    til: ReviewTrack = ReviewTrack(
        milestone="First_Sales",
        team="TIL Taskforce",
        scope=WellScope(UNREVIEWED_STATUSES, skip_producing_units=False),
        review_lead=LeadTime(days=75),
        target_lead=LeadTime(days=60),
    )
    wbco: ReviewTrack = ReviewTrack(
        milestone="Horizontal_Drilling",
        team="WBCO Taskforce",
        scope=WellScope(UNREVIEWED_STATUSES),
        review_lead=LeadTime(months=24),
        target_lead=LeadTime(months=18),
        by_clearance=True,
    )
    # Status prefixes that identify a closed clearance.
    closed_clearance_prefixes: tuple[str, ...] = ("3", "4")
    # Counties whose review rows are reported without a state or county.
    unlisted_counties: tuple[str, ...] = ("Doddridge", "Tyler", "Monroe")
    # If true, also review parcels that a wellbore crosses outside its own units.
    include_out_of_unit: bool = False
    # Add state to the ratio join key. Otherwise a county name shared by two states matches both, duplicating parcels.
    match_ratios_on_state: bool = False
    # Reviews due by the end of the current year have only that year's remaining workdays.
    year_end: date = date(2023, 12, 31)
    workdays_per_year: int = 251
    workdays_per_day: Decimal = Decimal("0.6876")
    # Maps a county with no ratios to the fallback county whose ratios it uses.
    ratio_donors: Mapping[str, str] = field(
        default_factory=lambda: {"Clinton": "Lycoming"}
    )
    # Fallback states for TIL rows of the combined table, keyed by parcel number prefix.
    fallback_states: Mapping[str, str] = field(
        default_factory=lambda: {"39": "OH", "54": "WV"}
    )

    @property
    def tracks(self) -> dict[str, ReviewTrack]:
        """The review tracks, keyed by category."""
        return {TIL: self.til, WBCO: self.wbco}
