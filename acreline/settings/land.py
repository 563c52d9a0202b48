"""State and county prefixes of parcel numbers, and filters for undeveloped wells."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class County:
    """A county and its parcel number prefix."""

    prefix: str
    state: str
    name: str


# Counties in the operating area, by state and county code. Only Monroe's prefix needs no trailing dash.
COUNTIES = (
    County("42-003-", "PA", "Allegheny"),
    County("42-035-", "PA", "Clinton"),
    County("42-051-", "PA", "Fayette"),
    County("42-059-", "PA", "Greene"),
    County("42-081-", "PA", "Lycoming"),
    County("42-113-", "PA", "Sullivan"),
    County("42-125-", "PA", "Washington"),
    County("42-129-", "PA", "Westmoreland"),
    County("54-017-", "WV", "Doddridge"),
    County("54-033-", "WV", "Harrison"),
    County("54-049-", "WV", "Marion"),
    County("54-051-", "WV", "Marshall"),
    County("54-061-", "WV", "Monongalia"),
    County("54-095-", "WV", "Tyler"),
    County("54-103-", "WV", "Wetzel"),
    County("39-013-", "OH", "Belmont"),
    County("39-111", "OH", "Monroe"),
)

# Maps a parcel number prefix to its state.
STATE_PREFIXES = {"42-": "PA", "54-": "WV", "39-": "OH"}

# Statuses of wells that have already been developed.
DEVELOPED_STATUSES = (
    "6_Frac Completed",
    "7_Producing",
    "8_Temporary Abandoned",
    "9_Abandoned",
    "10_Long Term Shut-In",
)


@dataclass(frozen=True)
class WellScope:
    """Well and unit filters that determine which parcels a report covers."""

    excluded_statuses: tuple[str, ...] = DEVELOPED_STATUSES
    skip_producing_units: bool = True


@dataclass(frozen=True)
class LandRules:
    """Location codes and the thresholds applied to GIS overlays."""

    counties: tuple[County, ...] = COUNTIES
    state_prefixes: Mapping[str, str] = field(default_factory=STATE_PREFIXES.copy)
    # A wellbore belongs to a unit when their intersection is longer than this many feet.
    min_unit_feet: Decimal = Decimal(25)
    # Thresholds for classifying a town unit: one with many lots, most of them small.
    small_lot_acres: Decimal = Decimal(3)
    town_unit_lots: int = 100
    town_unit_percent: Decimal = Decimal(80)
    # Rounding tolerance by which the sum of a parcel's shares may exceed 1.
    share_tolerance: Decimal = Decimal("0.0001")

    def counties_except(self, excluded_names: Collection[str]) -> tuple[County, ...]:
        """Return the configured counties, excluding those with the given names."""
        return tuple(
            county for county in self.counties if county.name not in excluded_names
        )
