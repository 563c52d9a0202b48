"""Derive each parcel's order action from its required and available title levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from acreline.functions.choices import first_match
from acreline.functions.text import lookup
from acreline.plans.orders.prices import (
    NEW_ABSTRACT,
    NEW_OPINION,
    NEW_TARGETED_SCOPE,
    UPGRADE,
)
from acreline.settings.budget import TitleRequirementRule, Policy
from acreline.settings.orders import ABSTRACT, NO_TITLE, OPINION, TARGETED_SCOPE

NO_ORDER_ACTION = "No Title Needed"
NEW_ORDER_ACTIONS = {
    OPINION: NEW_OPINION.budget_action,
    ABSTRACT: NEW_ABSTRACT.budget_action,
    TARGETED_SCOPE: NEW_TARGETED_SCOPE.budget_action,
}


def explode_policies(parcels: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Explode each parcel into one row per policy, named in ``budget_type``. Do joins first: this needs no shuffle."""
    return parcels.withColumn(
        "budget_type", explode(lit([policy.name for policy in policies]))
    )


def _rule_condition(rule: TitleRequirementRule) -> Column:
    acres = col("parcel_acreage")
    parcel_number = col("parcel_number")
    condition = col("tier").isin(list(rule.tiers))
    if rule.under_acres is not None:
        condition &= acres < rule.under_acres
    if rule.from_acres is not None:
        condition &= acres >= rule.from_acres
    if rule.with_prefix is not None:
        condition &= parcel_number.startswith(rule.with_prefix)
    if rule.without_prefix is not None:
        condition &= ~parcel_number.startswith(rule.without_prefix)
    if rule.leased_only:
        condition &= col("leased")
    return condition


def required_title_level(rules: Sequence[TitleRequirementRule]) -> Column:
    """Return the title level that a graded parcel requires under these rules."""
    return first_match(
        ((_rule_condition(rule), rule.level) for rule in rules), default=NO_TITLE
    )


def policy_title_level(policies: Sequence[Policy]) -> Column:
    """Return the title level that a graded parcel requires under the policy named in ``budget_type``."""
    return first_match(
        (col("budget_type") == policy.name, required_title_level(policy.rules))
        for policy in policies
    )


def needs_order() -> Column:
    """Return whether the available title is weaker than the required one."""
    return col("title_needed") < col("title_rank_available")


def with_actions(parcels: DataFrame, required_level: Column) -> DataFrame:
    """Add ``title_needed`` and the order action required to meet it, as a detailed and a summary label."""
    is_covered = ~needs_order()
    can_upgrade = (col("title_needed") == OPINION) & (
        col("title_rank_available") == ABSTRACT
    )
    action = when(is_covered, NO_ORDER_ACTION).when(can_upgrade, UPGRADE.budget_action)
    return parcels.withColumn("title_needed", required_level).withColumns(
        {
            "title_order_action": action.otherwise(
                lookup("title_needed", NEW_ORDER_ACTIONS)
            ),
            "title_order_action_macro": when(is_covered, "None")
            .when(can_upgrade, "Upgrade")
            .otherwise("New"),
        }
    )
