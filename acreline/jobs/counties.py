"""County-scoped jobs that read only the selected counties' data from the stored sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from acreline.functions.parcels import county_of
from acreline.plans.budget.report import title_budget
from acreline.plans.budget.stages import Budget
from acreline.settings import DEFAULTS, Settings
from acreline.sources.layout import load_tables_for_counties


def county_budget(
    spark: SparkSession,
    schema: str,
    counties: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the rows of the full title budget for parcels in ``counties``, using the sources loaded in ``schema``."""
    if unknown_counties := set(counties) - {
        county.name for county in settings.land.counties
    }:
        raise ValueError(
            f"the settings have no county named {', '.join(sorted(unknown_counties))}"
        )
    budget_df = title_budget(
        Budget(load_tables_for_counties(spark, schema, counties), settings)
    )
    return budget_df.filter(
        county_of("parcel_number", settings.land.counties).isin(*counties)
    )
