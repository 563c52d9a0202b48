"""CTE builders for the title budget view."""

from acreline.plans.budget import report
from acreline.plans.budget.actions import NEW_ORDER_ACTIONS, NO_ORDER_ACTION
from acreline.plans.budget.costs import (
    COST_BUCKETS,
    PRICE_COLUMNS,
    PRICED_DATES,
    PRODUCTION_PRICES,
)
from acreline.plans.budget.footprint import (
    AIR_CURVE,
    BUFFER,
    CONTACT_TIERS,
    EARLIEST_EVENTS,
    UNIT_ONLY,
    WELLBORE,
)
from acreline.plans.land.contacts import BUFFER_LAYER, LATERAL, PARCEL_LAYER, SWING
from acreline.plans.land.schedules import PRODUCTION, SANDBOX
from acreline.plans.orders.ledger import (
    BEST_TITLE_COLUMNS,
    IN_FLIGHT,
    INCURRED,
    PROJECTED,
)
from acreline.plans.orders.prices import PRODUCTS, UPGRADE
from acreline.settings import Settings
from acreline.settings.budget import TitleRequirementRule, Policy
from acreline.settings.orders import ABSTRACT, NO_TITLE, OPINION, OrderRules
from acreline.views import fragments as sql
from acreline.views.land import Ctes, build_unit_parcel_ctes

_NUMERIC_COLUMNS = (
    "business_plan_year",
    "business_plan_year_formula_checker",
    "title_workflow_rank",
)


def title_budget(settings: Settings) -> Ctes:
    """Build budget CTEs per scheduled parcel and published policy. Facts are aggregated per parcel before joining."""
    return {
        **build_unit_parcel_ctes(settings.budget.scope, settings.land),
        **_build_footprint_ctes(settings),
        **_parcels(settings),
        **_titles(settings),
        **_build_workflow_ctes(settings.orders),
        **_build_price_ctes(),
        **_build_fact_ctes(settings),
        **_build_policy_ctes(settings.budget.published_policies),
        "report": f"SELECT {', '.join(f'{_format_output_column(name)} AS {name}' for name in report.LAYOUT)} FROM costed",
    }


def _build_footprint_ctes(settings: Settings) -> Ctes:
    contact_rank = list(CONTACT_TIERS).index
    is_parcel_layer = sql.is_any("layer", PARCEL_LAYER)
    return {
        "contacts": f"""
            SELECT well_uid, well_name, gis_link, CASE
                WHEN {is_parcel_layer} AND {sql.is_any("well_stage", LATERAL)} THEN {contact_rank(WELLBORE)}
                WHEN {is_parcel_layer} AND {sql.is_any("well_stage", SWING)} THEN {contact_rank(AIR_CURVE)}
                WHEN {sql.is_any("layer", BUFFER_LAYER)} THEN {contact_rank(BUFFER)} END AS closeness
            FROM well_intersects
            UNION ALL
            SELECT well_uid, well_name, gis_link, {contact_rank(UNIT_ONLY)} FROM unit_reach""",
        "closest": """
            SELECT well_uid, gis_link, min(closeness) AS closeness,
                min(struct(closeness, well_name IS NULL, well_name)).well_name AS well_name
            FROM contacts WHERE gis_link IS NOT NULL AND closeness IS NOT NULL
            GROUP BY well_uid, gis_link""",
        "drilling": f"""
            SELECT well_uid,
                min(start_date) FILTER (WHERE {sql.is_any("schedule_name", SANDBOX)}) AS sandbox_start,
                min(start_date) FILTER (WHERE {sql.is_any("schedule_name", PRODUCTION)}) AS start_date
            FROM milestones
            WHERE start_date IS NOT NULL AND {sql.is_any("milestone", settings.budget.milestone)}
                AND {sql.is_any("schedule_name", PRODUCTION, SANDBOX)}
            GROUP BY well_uid""",
        "runs": "SELECT well_name, min(dev_run) AS dev_run FROM wells GROUP BY well_name",
        "footprint": f"""
            SELECT {sql.base_parcel("gis_link")} AS parcel_number, gis_link, c.well_name, dev_run, start_date,
                sandbox_start, array({sql.literal_list(CONTACT_TIERS)})[closeness] AS contact
            FROM closest c
            JOIN drilling d ON {sql.skew_join_condition("c", "d", "well_uid")}
            LEFT JOIN runs r ON {sql.skew_join_condition("c", "r", "well_name")}""",
    }


def _parcels(settings: Settings) -> Ctes:
    earliest_exprs = []
    for (date_col, wellbores_only), aliases in EARLIEST_EVENTS.items():
        condition = (
            f"contact = {sql.literal(WELLBORE)}"
            if wellbores_only
            else f"{date_col} IS NOT NULL"
        )
        first = f"min(if({condition}, struct({date_col}, well_name IS NULL, well_name, dev_run IS NULL, dev_run), NULL))"
        earliest_exprs += [
            f"{first}.{field} AS {alias}"
            for field, alias in zip((date_col, "dev_run", "well_name"), aliases)
        ]
    date_pairs = (
        "collect_set(if(start_date IS NULL, NULL, struct(start_date, sandbox_start)))"
    )
    county_by_prefix = {county.prefix: county.name for county in settings.land.counties}
    return {
        "scheduled": f"""
            SELECT parcel_number,
                {sql.lookup_prefix("parcel_number", settings.land.state_prefixes)} AS state,
                {sql.lookup_prefix("parcel_number", county_by_prefix)} AS county,
                {sql.distinct_list("contact")} AS wellbore_statuses,
                {sql.distinct_list("well_name")} AS wells,
                {sql.distinct_list("dev_run")} AS devruns,
                {sql.comma_list(f"sort_array({date_pairs}.start_date)")} AS hz_dates,
                min({sql.lookup("contact", CONTACT_TIERS)}) AS tier,
                {", ".join(earliest_exprs)}
            FROM (SELECT * FROM footprint DISTRIBUTE BY parcel_number) GROUP BY parcel_number""",
        "recorded": """
            SELECT gis_link, collect_set(struct(round(coalesce(post_drilling_acreage, gross_acreage), 6))) AS records
            FROM parcels WHERE gis_link IS NOT NULL GROUP BY gis_link""",
        "touched": f"""
            SELECT DISTINCT gis_link FROM contacts c JOIN drilling d ON {sql.skew_join_condition("c", "d", "well_uid")}
            WHERE gis_link IS NOT NULL AND closeness IS NOT NULL""",
        "pieces": f"""
            SELECT {sql.base_parcel("gis_link")} AS parcel_number, sum(acres) AS parcel_acreage,
                sort_array(collect_list(struct(gis_link, acres))) AS own
            FROM (SELECT gis_link, inline_outer(records) AS acres FROM touched LEFT JOIN recorded USING (gis_link))
            GROUP BY ALL""",
        "acreage": f"""
            SELECT parcel_number, parcel_acreage, {sql.comma_list("own.gis_link")} AS unmodified_parcels,
                if(parcel_acreage IS NULL, NULL, {sql.comma_list("own.acres")}) AS split_parcel_acreages
            FROM pieces""",
    }


def _titles(settings: Settings) -> Ctes:
    rules, prefix_cases = settings.orders, []
    for county in settings.land.counties_except(rules.unrepaired_counties):
        in_state = (
            sql.is_any("state", county.state)
            if county.name in rules.ambiguous_counties
            else "true"
        )
        prefix_cases.append(
            (
                f"{sql.is_any('county', county.name)} AND {in_state}",
                sql.literal(county.prefix),
            )
        )
    is_received = sql.is_any("order_status", *rules.received_statuses)
    return {
        "ledger": f"""
            SELECT *, coalesce(gis_link, {sql.case_when(prefix_cases)} || coalesce(parcel_text, '')) AS parcel_number,
                coalesce(
                    CAST(date_invoiced AS TIMESTAMP_NTZ),
                    CAST(coalesce(date_received, expected_date, due_date) + {rules.payment_days} AS TIMESTAMP_NTZ),
                    created_at) AS spend_date,
                CASE WHEN {sql.is_any("order_status", rules.ordered_status)} THEN {sql.literal(IN_FLIGHT)}
                    WHEN {is_received} AND date_invoiced IS NULL AND {sql.literal(settings.as_of)}
                        <= CAST(date_received + {rules.invoice_wait_days} AS TIMESTAMP_NTZ)
                        THEN {sql.literal(IN_FLIGHT)}
                    WHEN {is_received} OR {sql.is_any("order_status", *rules.settled_statuses)}
                        THEN {sql.literal(INCURRED)} END AS cost_state
            FROM title_orders WHERE {sql.is_other_than("order_type", *rules.unrelated_types)}""",
        "leading_orders": f"""
            SELECT parcel_number, min(struct(
                left(quality, 1), date_ordered IS NULL, -unix_date(date_ordered), {", ".join(BEST_TITLE_COLUMNS)}
            )) AS best
            FROM ledger GROUP BY parcel_number""",
        "titles": f"""
            SELECT parcel_number, {", ".join(f"best.{field} AS {alias}" for field, alias in BEST_TITLE_COLUMNS.items())}
            FROM leading_orders WHERE {sql.is_other_than("best.order_status", rules.canceled_status)}""",
    }


def _build_workflow_ctes(rules: OrderRules) -> Ctes:
    ranks = {step: rank for rank, step in enumerate(rules.workflow_steps, 2)}
    unknown_rank = len(rules.workflow_steps) + 2
    return {
        "ranked_steps": f"""
            SELECT {sql.base_parcel("gis_link")} AS parcel_number, workflow_id, workflow_status,
                if(workflow_status IS NULL, 1, {sql.recode("workflow_status", ranks, str(unknown_rank))}) AS step
            FROM parcel_workflow""",
        "workflow": f"""
            SELECT parcel_number, min(struct(
                -if({sql.is_any("workflow_status", *rules.reopening_steps)}, {unknown_rank}, step),
                workflow_id, workflow_status, step
            )) AS furthest
            FROM ranked_steps GROUP BY parcel_number""",
    }


def _build_price_ctes() -> Ctes:
    min_price_exprs = (
        f"min(unit_cost) FILTER (WHERE {sql.is_any('plan_action', product.forecast_action)}) AS {product.price_column}"
        for product in PRODUCTS
    )
    return {
        "price_book": f"""
            SELECT state, county, plan_year, struct({", ".join(min_price_exprs)}) AS prices FROM cost_forecasts
            WHERE plan_year IS NOT NULL AND {sql.is_any("forecast_status", "Active")}
            GROUP BY state, county, plan_year""",
        "county_prices": """
            SELECT state, county, map_from_entries(collect_list(struct(plan_year, prices))) AS prices_by_year
            FROM price_book GROUP BY state, county""",
    }


def _build_fact_ctes(settings: Settings) -> Ctes:
    rules = settings.budget
    dev_year = "year(earliest_dev_date)"
    as_of = sql.literal(settings.as_of)
    due_date = f"CAST(earliest_dev_date - {rules.lead_days} AS TIMESTAMP_NTZ)"
    heirship_rate = sql.lookup(
        "p.county", rules.heirship_rates, sql.literal(rules.default_heirship_rate)
    )
    price_exprs = (
        f"try_element_at(prices_by_year, year({date_col})) AS {prefix}prices"
        for prefix, date_col in PRICED_DATES.items()
    )
    return {
        "leases": f"""
            SELECT gis_link AS parcel_number, count(*) AS sound_leases FROM agreements
            WHERE {sql.is_any("health_flag", "Y")} GROUP BY gis_link""",
        "joined": """
            SELECT * FROM scheduled LEFT JOIN acreage USING (parcel_number) LEFT JOIN titles USING (parcel_number)
            LEFT JOIN leases USING (parcel_number) LEFT JOIN workflow USING (parcel_number)""",
        "graded": f"""
            SELECT p.*, {", ".join(price_exprs)},
                {sql.recode("title_tracker_type", settings.orders.title_levels, str(NO_TITLE))} AS title_rank_available,
                if(sound_leases IS NULL, 'No', 'Yes') AS in_all_purpose_table,
                furthest.workflow_status AS wrp_status, furthest.step AS title_workflow_rank,
                CASE WHEN {dev_year} < {rules.catch_up_year} THEN 1
                    WHEN {dev_year} - {rules.lead_years} < {rules.catch_up_year} THEN 2
                    ELSE 3 END AS business_plan_year_formula_checker,
                coalesce(spend_date, if({due_date} < {as_of}, {as_of}, {due_date})) AS dollar_spend_date,
                CAST({heirship_rate} * {sql.literal(rules.heirship_fee)} AS DECIMAL(18, 2)) AS heirship_cost_incl_tc
            FROM joined p LEFT JOIN county_prices c ON p.state = c.state AND {sql.skew_join_condition("p", "c", "county")}""",
        "facts": f"""
            SELECT *, year(dollar_spend_date) AS dollar_spend_date_year,
                CASE business_plan_year_formula_checker WHEN 1 THEN {dev_year} WHEN 2 THEN {rules.catch_up_year}
                    ELSE {dev_year} - {rules.lead_years} END AS business_plan_year,
                if(title_workflow_rank = {len(settings.orders.workflow_steps) + 1}, 0, heirship_cost_incl_tc)
                    AS heirship_cost
            FROM graded""",
    }


def _build_rule_condition(rule: TitleRequirementRule) -> str:
    filters = {
        "parcel_acreage < {}": rule.under_acres,
        "parcel_acreage >= {}": rule.from_acres,
        "startswith(parcel_number, {})": rule.with_prefix,
        "NOT startswith(parcel_number, {})": rule.without_prefix,
    }
    conditions = [
        template.format(sql.literal(value))
        for template, value in filters.items()
        if value is not None
    ]
    return " AND ".join(
        [
            sql.is_in("tier", rule.tiers),
            *conditions,
            *["sound_leases > 0"] * rule.leased_only,
        ]
    )


def _build_policy_ctes(policies: tuple[Policy, ...]) -> Ctes:
    policy_structs = (f"""struct({sql.literal(policy.name)} AS budget_type,
            parcel_number || {sql.literal(policy.key_suffix)} AS {report.BUDGET_KEY},
            NOT {sql.is_in("county", policy.unlisted_counties)} AS is_listed,
            {sql.case_when(((_build_rule_condition(rule), str(rule.level)) for rule in policy.rules), str(NO_TITLE))}
                AS title_needed)""" for policy in policies)
    price_exprs = (
        f"if(is_listed, {prefix}prices.{product.price_column}, NULL) AS {prefix}{product.price_column}"
        for prefix in PRICED_DATES
        for product in PRODUCTS
    )
    action_price_cases = (
        (
            f"title_order_action = {sql.literal(product.budget_action)}",
            PRODUCTION_PRICES + product.price_column,
        )
        for product in PRODUCTS
    )
    is_upgradable = f"title_needed = {OPINION} AND title_rank_available = {ABSTRACT}"
    return {
        "needs": f"""
            SELECT *, title_needed >= title_rank_available AS covered
            FROM (SELECT *, inline(array({", ".join(policy_structs)})) FROM facts)""",
        "actions": f"""
            SELECT * EXCEPT (county), if(is_listed, county, NULL) AS county, {", ".join(price_exprs)},
                CASE WHEN covered THEN {sql.literal(NO_ORDER_ACTION)}
                    WHEN {is_upgradable} THEN {sql.literal(UPGRADE.budget_action)}
                    ELSE {sql.lookup("title_needed", NEW_ORDER_ACTIONS)} END AS title_order_action,
                CASE WHEN covered THEN 'None' WHEN {is_upgradable} THEN 'Upgrade' ELSE 'New' END
                    AS title_order_action_macro
            FROM needs""",
        "costed": f"""
            SELECT *, coalesce(if(covered, cost_state, NULL), {sql.literal(PROJECTED)}) AS cost_type,
                if(cost_state IS NULL, price, 0) AS projected_costs,
                if(covered AND cost_state = {sql.literal(IN_FLIGHT)}, estimated_title_cost, 0) AS in_flight_costs,
                if(covered AND cost_state = {sql.literal(INCURRED)}, actual_title_cost, 0) AS paid_title_costs,
                if(cost_state IS NULL, price, coalesce(actual_title_cost, estimated_title_cost, price))
                    AS consolidated_costs
            FROM (SELECT *, {sql.case_when(action_price_cases, "0")} AS price FROM actions)""",
    }


def _format_output_column(name: str) -> str:
    """Return SQL that casts a report column to its output type and fills nulls with its placeholder, if it has one."""
    if name in report.MAY_STAY_NULL or name.startswith("heirship_cost"):
        return name
    if name in PRICE_COLUMNS + COST_BUCKETS:
        return (
            f"coalesce({sql.format_money(name)}, {sql.literal(report.MISSING_MONEY)})"
        )
    if name in report.SHOWN_AS_DOUBLE:
        return f"coalesce(double({name}), {report.MISSING_NUMBER})"
    if name in _NUMERIC_COLUMNS:
        return f"coalesce({name}, {report.MISSING_NUMBER})"
    if name in report.EVENT_DATES:
        return f"coalesce({name}, {sql.literal(report.MISSING_DATE)})"
    return f"coalesce(string({name}), {sql.literal(report.MISSING_TEXT)})"
