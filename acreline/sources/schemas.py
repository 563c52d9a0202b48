"""Schemas for the twelve source tables and two planning tables. The first column of each table is its key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
INTEGER = IntegerType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = DecimalType(18, 8)
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One row per mapped stage of a well, with its well record and clearance.
    "wells": _build_schema(
        well_uid=TEXT,
        well_name=TEXT,
        well_stage=TEXT,
        well_status=TEXT,
        map_drill_date=DATE,
        map_sales_date=DATE,
        dev_run=TEXT,
        clearance_status=TEXT,
        clearance_run=TEXT,
    ),
    # Three GIS overlays of wellbores, distinguished by layer: parcel, buffer and unit.
    "well_intersects": _build_schema(
        well_uid=TEXT,
        well_name=TEXT,
        layer=TEXT,
        well_stage=TEXT,
        gis_link=TEXT,
        unit_uid=TEXT,
        intersect_length=QUANTITY,
    ),
    # The GIS overlay of units and parcels.
    "unit_parcels": _build_schema(
        unit_uid=TEXT,
        unit_name=TEXT,
        unit_status=TEXT,
        gis_link=TEXT,
        percent_in_unit=QUANTITY,
        intersect_acreage=QUANTITY,
        gross_acre=QUANTITY,
    ),
    # The union of the production and draft (sandbox) schedules.
    "milestones": _build_schema(
        well_uid=TEXT,
        schedule_name=TEXT,
        milestone=TEXT,
        start_date=DATE,
        dev_run=TEXT,
        dev_run_start=DATE,
    ),
    # One row per parcel record.
    "parcels": _build_schema(
        parcel_id=TEXT,
        parcel_name=TEXT,
        gis_link=TEXT,
        state=TEXT,
        county=TEXT,
        gross_acreage=QUANTITY,
        post_drilling_acreage=QUANTITY,
    ),
    # One row per mineral tract, with its parcel links.
    "tracts": _build_schema(
        tract_id=ID,
        tract_name=TEXT,
        state=TEXT,
        county=TEXT,
        tract_status=TEXT,
        parcel_ids=ArrayType(TEXT),
    ),
    # One row per right of an owner in a tract. Rows with the same right_id are duplicates.
    "ownership_rights": _build_schema(
        right_id=ID,
        tract_id=ID,
        owner_id=ID,
        owner_name=TEXT,
        record_type=TEXT,
        interest=QUANTITY,
        unit_formation=INTEGER,
        royalty_rate=QUANTITY,
        lease_burdens=QUANTITY,
        wi_status=TEXT,
        right_status=TEXT,
        suspense_recommended=TEXT,
        comments=TEXT,
        created_by_id=ID,
        created_at=TIMESTAMP_NTZ,
    ),
    # One row per order for title work.
    "title_orders": _build_schema(
        order_id=ID,
        gis_link=TEXT,
        parcel_text=TEXT,
        state=TEXT,
        county=TEXT,
        order_type=TEXT,
        order_status=TEXT,
        quality=TEXT,
        certifier=TEXT,
        title_cost=MONEY,
        estimated_cost=MONEY,
        date_ordered=DATE,
        due_date=DATE,
        expected_date=DATE,
        date_received=DATE,
        date_invoiced=DATE,
        created_at=TIMESTAMP_NTZ,
    ),
    # Title workflow status, one row per parcel and related well.
    "parcel_workflow": _build_schema(
        workflow_id=ID, gis_link=TEXT, workflow_status=TEXT, modified_at=TIMESTAMP_NTZ
    ),
    # One row per land agreement, parcel and participant.
    "agreements": _build_schema(
        agreement_number=TEXT,
        gis_link=TEXT,
        agreement_type=TEXT,
        agreement_name=TEXT,
        original_lessee=TEXT,
        agreement_date=DATE,
        acres_gross=QUANTITY,
        acres_net=QUANTITY,
        participant_name=TEXT,
        agreement_status=TEXT,
        health_flag=TEXT,
    ),
    # One row per user.
    "staff": _build_schema(
        user_id=ID,
        user_name=TEXT,
        job_title=TEXT,
        contact_status=TEXT,
        reports_to_id=ID,
    ),
    # The forecast unit cost of each title action, by year and county.
    "cost_forecasts": _build_schema(
        forecast_id=ID,
        plan_year=INTEGER,
        state=TEXT,
        county=TEXT,
        forecast_status=TEXT,
        plan_action=TEXT,
        unit_cost=MONEY,
    ),
}

# Optional input tables for the planning jobs. No report reads them.
PLANNING_SCHEMAS = {
    # One row per budget allotment for a year's title orders; budget cuts are negative amounts.
    "spending_limits": _build_schema(
        allotment_id=ID, plan_year=INTEGER, allotment_status=TEXT, amount=MONEY
    ),
    # One row per inclusive date range in which a user works only a fraction of each day.
    "staff_availability": _build_schema(
        period_id=ID, user_id=ID, from_date=DATE, to_date=DATE, work_share=QUANTITY
    ),
}
ALL_SCHEMAS = SCHEMAS | PLANNING_SCHEMAS


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong data type."""


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in ALL_SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate a source table's schema and select its declared columns in schema order."""
    validate_schema(name, df.schema)
    expected_columns = ALL_SCHEMAS[name].fieldNames()
    return df if df.columns == expected_columns else df.select(*expected_columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and eliminate joins to it."""
    return spark.createDataFrame([], schema).limit(0)
