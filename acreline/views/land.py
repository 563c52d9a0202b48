"""CTEs for the two small report views, and the well-to-parcel CTEs shared by the other views."""

from acreline.plans.land.contacts import LATERAL, UNIT_LAYER
from acreline.plans.staff.teams import CONTACT_STATUSES, UNCLEAR_STATUS
from acreline.settings import Settings
from acreline.settings.land import LandRules, WellScope
from acreline.views import fragments as sql

# Ordered mapping of CTE name to query. Each may reference earlier CTEs; the last is the view's final SELECT.
Ctes = dict[str, str]


def build_unit_parcel_ctes(scope: WellScope, land_rules: LandRules) -> Ctes:
    """Build the CTEs for ``wells_in_scope`` and ``unit_reach``, which maps those wells to their units' parcels."""
    unit_filter = (
        f"NOT {sql.contains_ignore_case('unit_status', 'Producing')}"
        if scope.skip_producing_units
        else "true"
    )
    return {
        "wells_in_scope": f"""
            SELECT DISTINCT well_uid, well_name FROM wells
            WHERE {sql.is_any("well_stage", LATERAL)}
                AND {sql.is_other_than("well_status", *scope.excluded_statuses)}""",
        "unit_crossings": f"""
            SELECT DISTINCT well_uid, unit_uid FROM well_intersects
            WHERE {sql.is_any("layer", UNIT_LAYER)} AND intersect_length > {sql.literal(land_rules.min_unit_feet)}""",
        "unit_pieces": f"SELECT DISTINCT unit_uid, gis_link FROM unit_parcels WHERE gis_link IS NOT NULL AND {unit_filter}",
        "unit_reach": f"""
            SELECT w.well_uid, w.well_name, p.gis_link
            FROM wells_in_scope w
            JOIN unit_crossings c ON {sql.skew_join_condition("w", "c", "well_uid")}
            JOIN unit_pieces p ON {sql.skew_join_condition("c", "p", "unit_uid")}""",
    }


def fee_in_unit(_settings: Settings) -> Ctes:
    """Build the query that joins unit parcels to active fee agreements on parcel number."""
    return {
        "report": f"""
            SELECT unit_uid, unit_name, u.gis_link, agreement_number, agreement_type, agreement_name, original_lessee,
                agreement_date, acres_gross, acres_net, participant_name
            FROM unit_parcels u JOIN agreements a ON {sql.skew_join_condition("u", "a", "gis_link")}
            WHERE {sql.is_any("agreement_status", "Active")} AND {sql.is_any("agreement_type", "Fee")}"""
    }


def analyst_productivity(settings: Settings) -> Ctes:
    """Build the CTEs that compute ownership rights created per active day for each analyst on a team."""
    rules = settings.staff
    team_expr = sql.case_when(
        (sql.is_any(column, *names), sql.literal(rule.team))
        for rule in rules.team_rules
        for column, names in (("user_name", rule.people), ("reports_to", rule.managers))
        if names
    )
    is_excluded = " OR ".join(
        sql.ends_with("user_name", suffix)
        for suffix in rules.productivity_excluded_suffixes
    )
    return {
        "people": """
            SELECT s.*, m.user_name AS reports_to FROM staff s LEFT JOIN staff m ON s.reports_to_id = m.user_id""",
        "analysts": f"""
            SELECT *, string({team_expr}) AS taskforce FROM people
            WHERE {sql.contains_ignore_case("job_title", rules.analyst_title_word)}
                AND user_name IS NOT NULL AND NOT ({is_excluded or "false"})""",
        "output": f"""
            SELECT created_by_id, count(DISTINCT date(created_at)) AS active_days, count(*) AS rights
            FROM ownership_rights
            WHERE {sql.is_any("record_type", *settings.ownership.drilling_record_types)}
                AND created_at > {sql.literal(rules.counted_after)}
            GROUP BY created_by_id""",
        "report": f"""
            SELECT created_by_id, user_name, job_title, contact_status,
                {sql.recode("contact_status", CONTACT_STATUSES, sql.literal(UNCLEAR_STATUS))} AS active_status,
                reports_to, taskforce,
                'Title Analyst ' || row_number() OVER (ORDER BY lower(user_name), created_by_id) AS title_analyst,
                active_days, rights AS ownership_rights_created,
                {sql.rounded_quotient("rights", "active_days", 10, 4)} AS avg_ors_per_active_day
            FROM output JOIN analysts ON created_by_id = user_id
            WHERE taskforce IS NOT NULL""",
    }
