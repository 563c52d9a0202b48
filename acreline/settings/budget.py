"""Ordering policies and other business rules for the title budget."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column

from acreline.settings.land import WellScope
from acreline.settings.orders import ABSTRACT, OPINION, TARGETED_SCOPE

# Parcel exposure tiers: crossed by a wellbore, within its buffer, or only in its unit.
CROSSED, BUFFERED, IN_UNIT = 1, 2, 3

WEST_VIRGINIA_CODE = "54"
SMALL_ACRES = Decimal(5)


@dataclass(frozen=True)
class TitleRequirementRule:
    """A rule that assigns a required title ``level`` to parcels matching all of its conditions.

    A parcel with null acreage matches neither acreage condition.
    """

    level: int
    tiers: tuple[int, ...] = (CROSSED, BUFFERED, IN_UNIT)
    under_acres: Decimal | Column | None = None
    from_acres: Decimal | Column | None = None
    with_prefix: str | None = None
    without_prefix: str | None = None
    leased_only: bool = False


@dataclass(frozen=True)
class Policy:
    """An ordering policy. The first matching rule sets the title level; if none matches, no title is required."""

    name: str
    key_suffix: str
    rules: tuple[TitleRequirementRule, ...]
    # Counties excluded from this policy's county name lookup and pricing.
    unlisted_counties: tuple[str, ...] = ()
    # A shelved policy appears in comparisons but not in the published budget.
    shelved: bool = False


def build_threshold_rules(
    wellbore_acres: Decimal | Column,
    other_acres: Decimal | Column,
    order_unleased: bool,
) -> tuple[TitleRequirementRule, ...]:
    """Build rules that require less title work below an acreage threshold, which may vary by row."""
    bore_tiers = (CROSSED, BUFFERED)
    return (
        TitleRequirementRule(
            TARGETED_SCOPE,
            bore_tiers,
            under_acres=wellbore_acres,
            without_prefix=WEST_VIRGINIA_CODE,
        ),
        TitleRequirementRule(OPINION, bore_tiers),
        TitleRequirementRule(ABSTRACT, from_acres=other_acres),
        TitleRequirementRule(TARGETED_SCOPE, leased_only=not order_unleased),
    )


# The first policy is the one currently in effect and the baseline for comparisons.
POLICIES = (
    Policy(
        "Current (Reduced)",
        "-Current-(Reduced)",
        build_threshold_rules(SMALL_ACRES, SMALL_ACRES, order_unleased=False),
    ),
    Policy(
        "Ideal",
        "-Ideal",
        (
            TitleRequirementRule(OPINION, (CROSSED, BUFFERED)),
            TitleRequirementRule(ABSTRACT),
        ),
        unlisted_counties=("Tyler", "Monroe"),
    ),
    Policy(
        "Medium",
        "-Medium",
        build_threshold_rules(SMALL_ACRES, SMALL_ACRES, order_unleased=True),
        unlisted_counties=("Tyler", "Monroe"),
    ),
    Policy(
        "Medium Low",
        "-Medium-Low",
        (
            TitleRequirementRule(OPINION, (CROSSED,)),
            TitleRequirementRule(OPINION, (BUFFERED,), with_prefix=WEST_VIRGINIA_CODE),
            TitleRequirementRule(TARGETED_SCOPE),
        ),
        unlisted_counties=("Tyler", "Monroe"),
        shelved=True,
    ),
)

# Fraction of parcels that require heirship research, by county.
HEIRSHIP_RATES = {
    "Allegheny": Decimal("0.002"),
    "Fayette": Decimal("0.005"),
    "Greene": Decimal("0.009"),
    "Marion": Decimal("0.063"),
    "Marshall": Decimal("0.009"),
    "Washington": Decimal("0.005"),
    "Wetzel": Decimal("0.143"),
}


@dataclass(frozen=True)
class BudgetRules:
    """Settings for ordering policies, plan years and heirship fees."""

    policies: tuple[Policy, ...] = POLICIES
    scope: WellScope = WellScope()
    milestone: str = "Horizontal_Drilling"

    # Lead time between title work and drilling. Work that has missed this window is assigned to the catch-up year.
    lead_years: int = 3
    lead_days: int = 1095
    catch_up_year: int = 2022

    heirship_fee: Decimal = Decimal(10200)
    heirship_rates: Mapping[str, Decimal] = field(default_factory=HEIRSHIP_RATES.copy)
    default_heirship_rate: Decimal = Decimal("0.001")

    def __post_init__(self) -> None:
        if not self.published_policies:
            raise ValueError("the budget needs at least one policy that is not shelved")
        for attribute in ("name", "key_suffix"):
            if len({getattr(policy, attribute) for policy in self.policies}) < len(
                self.policies
            ):
                raise ValueError(f"two policies have the same {attribute}")

    @property
    def current_policy(self) -> Policy:
        """The policy currently in effect."""
        return self.policies[0]

    @property
    def published_policies(self) -> tuple[Policy, ...]:
        """The policies shown in the published budget."""
        return tuple(policy for policy in self.policies if not policy.shelved)


@dataclass(frozen=True)
class FundingRules:
    """Spending limits applied when selecting title orders."""

    # Fixed limit for every year. If unset, each year's limit is its approved allotments in ``spending_limits``.
    yearly_limit: Decimal | None = None
    approved_status: str = "Approved"
    # If that table is also missing, the limit is this fraction of the mean yearly cost of all open orders.
    default_share: Decimal = Decimal("0.5")
