"""A builder for small, hand-worked maps and schedules."""

from collections import defaultdict
from typing import Any


class LandDataBuilder:
    """Collects source rows; pass ``**land.tables`` to the ``folder_of`` fixture."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict[str, Any]]] = defaultdict(list)

    def add(self, table: str, **row: Any) -> None:
        self.tables[table].append(row)

    def numbered(self, table: str, id_column: str, **row: Any) -> int:
        number = len(self.tables[table]) + 1
        self.add(table, **{id_column: number}, **row)
        return number

    def well(
        self,
        name: str,
        drill: str | None = None,
        draft: str | None = None,
        sales: str | None = None,
        **row
    ):
        """A planned lateral with an open clearance and a unit of the same name."""
        defaults = {
            "well_stage": "Lateral",
            "well_status": "1_Planned",
            "clearance_status": "1 - In Review",
        }
        self.add("wells", well_uid=name, well_name=name, **{**defaults, **row})
        self.add(
            "well_intersects",
            well_uid=name,
            layer="unit",
            unit_uid=name,
            intersect_length=100,
        )
        for schedule, milestone, day in (
            ("production", "Horizontal_Drilling", drill),
            ("sandbox", "Horizontal_Drilling", draft),
            ("production", "First_Sales", sales),
        ):
            event = {
                "schedule_name": schedule,
                "milestone": milestone,
                "start_date": day,
            }
            self.add("milestones", well_uid=name, dev_run=row.get("dev_run"), **event)

    def in_unit(
        self, well: str, *links: str, status: str = "Planned", **row: Any
    ) -> None:
        for link in links:
            self.add(
                "unit_parcels", unit_uid=well, unit_status=status, gis_link=link, **row
            )

    def crosses(
        self, well: str, *links: str, stage: str = "Lateral", layer: str = "parcel"
    ) -> None:
        for link in links:
            self.add(
                "well_intersects",
                well_uid=well,
                well_name=well,
                layer=layer,
                well_stage=stage,
                gis_link=link,
            )

    def parcel(self, link: str, acres: str | int | None = None, **row: Any) -> None:
        self.add("parcels", parcel_id=link, gis_link=link, gross_acreage=acres, **row)

    def order(
        self,
        link: str | None,
        kind: str = "Abstract",
        status: str | None = "Title Received",
        **row
    ) -> int:
        row = {
            "gis_link": link,
            "order_type": kind,
            "order_status": status,
            "created_at": "2020-02-02 08:30",
            **row,
        }
        return self.numbered("title_orders", "order_id", **row)

    def workflow(self, link: str, *statuses: str | None) -> None:
        for status in statuses:
            row = {
                "gis_link": link,
                "workflow_status": status,
                "modified_at": "2022-01-01",
            }
            self.numbered("parcel_workflow", "workflow_id", **row)

    def rights(self, count: int, **row: Any) -> None:
        defaults = {
            "owner_id": 1,
            "owner_name": "Owner",
            "record_type": "Royalty",
            "unit_formation": 1,
        }
        entered = {"created_by_id": 0, "created_at": "2020-01-01"}
        for _ in range(count):
            self.numbered(
                "ownership_rights", "right_id", **{**defaults, **entered, **row}
            )
