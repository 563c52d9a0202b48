"""Team membership and the management hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit

from acreline.functions.choices import first_match
from acreline.functions.dates import timestamp_ntz_literal
from acreline.functions.text import is_one_of, lookup_normalized
from acreline.operators.hierarchy import roll_up
from acreline.operators.tagging import explode_tags
from acreline.settings import Settings
from acreline.settings.staff import StaffRules
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized

ACTIVE = "Active"
# Maps the contact status flag to a label; any other value is flagged for manual review.
CONTACT_STATUSES = {"TRUE": ACTIVE, "FALSE": "Inactive"}
UNCLEAR_STATUS = "<CHECK>"


def in_productivity_period(rules: StaffRules) -> Column:
    """Return a predicate matching ``ownership_rights`` rows created within the productivity reporting period."""
    return col("created_at") > timestamp_ntz_literal(rules.counted_after)


def get_team_members(staff_df: DataFrame, rules: StaffRules) -> DataFrame:
    """Return the staff rows matching a team rule, adding ``reports_to``, ``taskforce`` and ``active_status``."""
    managers_df = staff_df.selectExpr(
        "user_id AS reports_to_id", "user_name AS reports_to"
    )
    team = first_match(
        (is_one_of(column, *names), rule.team)
        for rule in rules.team_rules
        for column, names in (("user_name", rule.people), ("reports_to", rule.managers))
        if names
    )
    status = coalesce(
        lookup_normalized("contact_status", CONTACT_STATUSES), lit(UNCLEAR_STATUS)
    )
    return (
        staff_df.join(managers_df, "reports_to_id", "left")
        .withColumns({"taskforce": team.cast("string"), "active_status": status})
        .filter(isnotnull("taskforce"))
    )


def get_review_teams(staff_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(category, user_id, user_name)`` for the active members of each review team."""
    active_df = get_team_members(staff_df, settings.staff).filter(
        col("active_status") == ACTIVE
    )
    conditions = {
        category: col("taskforce") == track.team
        for category, track in settings.reviews.tracks.items()
    }
    return explode_tags(active_df, "category", conditions).select(
        "category", "user_id", "user_name"
    )


def compute_management_rollup(tables: Tables, rules: StaffRules) -> DataFrame:
    """Return each user's hierarchy position and the number of rights created by them and all their subordinates.

    Users in a reporting cycle count as each other's superiors, but never as their own.
    """
    rights_counts_df = (
        tables.ownership_rights.filter(in_productivity_period(rules))
        .groupBy(col("created_by_id").alias("user_id"))
        .agg(count_distinct("right_id").alias("own_rights"))
    )
    hierarchy_df = tables.staff.select("user_id", "reports_to_id")
    users_df = materialized(
        hierarchy_df.join(rights_counts_df, "user_id", "left").fillna(0, "own_rights")
    )
    return users_df.join(
        roll_up(users_df, "user_id", "reports_to_id", "own_rights"), "user_id"
    ).selectExpr(
        "user_id",
        "ancestors AS superior_count",
        "descendants AS subordinate_count",
        "in_loop",
        "own_rights",
        "total AS team_rights",
    )
