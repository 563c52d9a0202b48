"""Title order audits: duplicate orders, parcel number typos and stale titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from acreline.functions.numbers import sum_or_zero
from acreline.functions.parcels import PLACE_CODE_LENGTH, base_parcel
from acreline.operators.joins import skew_join
from acreline.operators.matching import find_one_edit_pairs
from acreline.operators.running import with_running_aggregates
from acreline.plans.orders.delivery import was_placed
from acreline.plans.orders.ledger import build_order_ledger, get_title_candidates
from acreline.plans.ownership.rights import formation_rights, reached_parcels
from acreline.settings import Settings
from acreline.sources.tables import Tables


def find_duplicate_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Find orders placed while earlier orders on the same parcel were still outstanding.

    Each row includes the number of outstanding orders and the ID of the earliest one.

    A sweep line avoids a self-join. Each parcel's events are scanned in reverse chronological order,
    adding 1 at an order's delivery and subtracting 1 at its placement, so the running sum at a placement
    is the number of other orders outstanding at that time.
    """
    has_open_interval = expr("date_received IS NULL OR date_received > date_ordered")
    is_placement = col("is_placement")
    events = (
        get_title_candidates(orders, settings)
        .filter(was_placed(settings.orders))
        .withColumn("is_placement", explode(array(lit(True), lit(False))))
        .filter(is_placement | has_open_interval)
        .select(
            "order_id",
            "parcel_number",
            "date_ordered",
            "estimated_cost",
            is_placement,
            when(is_placement, col("date_ordered"))
            .otherwise(col("date_received"))
            .alias("day"),
            when(is_placement, -has_open_interval.cast("int"))
            .otherwise(1)
            .alias("step"),
        )
    )
    running_totals = with_running_aggregates(
        events,
        {
            "outstanding_orders": ("sum", col("step")),
            "first": ("min", when(~is_placement, struct("date_ordered", "order_id"))),
        },
        order=[desc_nulls_first("day"), desc("is_placement"), desc("order_id")],
        by=["parcel_number"],
    )
    return running_totals.filter("is_placement AND outstanding_orders > 0").select(
        "order_id",
        "parcel_number",
        "date_ordered",
        "estimated_cost",
        "outstanding_orders",
        col("first.order_id").alias("first_outstanding_id"),
    )


def find_parcel_typo_candidates(tables: Tables, settings: Settings) -> DataFrame:
    """For each order whose repaired parcel number is unmatched, find same-county base parcels one edit away."""
    parcels = tables.parcels.filter(isnotnull("gis_link"))
    known_numbers = parcels.select(
        explode(array("gis_link", base_parcel("gis_link"))).alias("parcel_number")
    )
    repaired_orders = (
        build_order_ledger(tables.title_orders, settings)
        .filter("repaired")
        .select("order_id", "parcel_number")
    )
    unmatched = skew_join(
        repaired_orders, known_numbers.distinct(), "parcel_number", "left_anti"
    )
    # A parcel number has at most (length x alphabet size) neighbours, so window partitions are bounded for any input.
    candidates = find_one_edit_pairs(
        unmatched.select("parcel_number").distinct(),
        parcels.select(base_parcel("gis_link").alias("candidate")).distinct(),
        fixed_prefix=PLACE_CODE_LENGTH,
    ).withColumn(
        "candidate_count", count("*").over(Window.partitionBy("parcel_number"))
    )
    return skew_join(unmatched, candidates, "parcel_number", "left").select(
        "order_id",
        "parcel_number",
        "candidate",
        zeroifnull("candidate_count").alias("candidate_count"),
    )


def stale_titles(tables: Tables, settings: Settings) -> DataFrame:
    """Find base parcels with ownership rights created after the date their latest title was received."""
    last_received_dates = (
        build_order_ledger(tables.title_orders, settings)
        .filter("parcel_number IS NOT NULL AND date_received IS NOT NULL")
        .groupBy(base_parcel("parcel_number").alias("parcel_number"))
        .agg(F.max("date_received").alias("last_received"))
    )
    tract_parcels = (
        reached_parcels(tables, settings.ownership)
        .select("tract_id", base_parcel("gis_link").alias("parcel_number"))
        .distinct()
    )
    # Each right belongs to one tract, so daily counts per tract can be summed without double counting.
    daily_rights = (
        formation_rights(tables.ownership_rights, settings.ownership)
        .groupBy("tract_id", to_date("created_at").alias("day"))
        .agg(
            count_distinct("right_id").alias("rights"),
            F.min("created_at").alias("first_at"),
        )
    )
    is_new = col("day") > col("last_received")
    return (
        skew_join(
            daily_rights,
            skew_join(tract_parcels, last_received_dates, "parcel_number"),
            "tract_id",
        )
        .groupBy("parcel_number", "last_received")
        .agg(
            sum_or_zero("rights").alias("all_rights"),
            sum_or_zero(when(is_new, col("rights"))).alias("new_rights"),
            F.min(when(is_new, col("first_at"))).alias("first_new_at"),
        )
        .filter("new_rights > 0")
    )
