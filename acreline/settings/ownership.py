"""Rules for which ownership rights and tracts count towards review workload."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class OwnershipRules:
    """Record types, tract markers and the fallback tract factor."""

    # Record types with an owner label, such as "Mineral Owner".
    owner_record_types: tuple[str, ...] = (
        "Mineral",
        "Royalty",
        "WI",
        "NPRI",
        "Surface",
        "ORRI",
        "Coal",
    )
    # Record types reviewed before drilling; all other types are reviewed before first sales.
    drilling_record_types: tuple[str, ...] = ("Mineral", "WI")
    mineral_record_type: str = "Mineral"
    royalty_record_type: str = "Royalty"
    working_record_type: str = "WI"
    target_formation: int = 1
    complete_status: str = "Complete"
    # Marker in a tract name that identifies an accounting-only tract with no physical land.
    apportionment_marker: str = "Apportionment"
    # Default tracts-per-parcel ratio for counties with no completed tracts.
    default_tract_factor: Decimal = Decimal("0.75")
    # A tract is balanced when its interests sum to 1 within this tolerance.
    balance_tolerance: Decimal = Decimal("0.0001")
