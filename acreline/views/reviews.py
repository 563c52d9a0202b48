"""CTEs for the TIL and WBCO review views."""

from acreline.plans.land.contacts import (
    ABANDONED,
    NOT_CROSSED,
    PARCEL_LAYER,
    STAGE_LABELS,
)
from acreline.plans.land.schedules import PRODUCTION
from acreline.plans.reviews.reports import LAYOUTS, workdays_left
from acreline.settings import Settings
from acreline.settings.reviews import WBCO, LeadTime, ReviewRules, ReviewTrack
from acreline.views import fragments as sql
from acreline.views.land import Ctes, build_unit_parcel_ctes


def review(category: str, settings: Settings) -> Ctes:
    """Build the CTEs that compute each parcel's deadline and estimated effort for one review track."""
    rules = settings.reviews
    track = rules.tracks[category]
    state_condition = "d.state = r.state" if rules.match_ratios_on_state else "true"
    workdays_expr = sql.rounded_quotient(
        "adjusted_ors_need_per_parcel", "average_ors_per_person_per_day", 18, 2
    )
    return {
        **build_unit_parcel_ctes(track.scope, settings.land),
        **_build_event_ctes(track, rules),
        **_deadlines(track, settings),
        **_ratios(category, settings),
        **_build_throughput_ctes(category, settings),
        "sized": f"""
            SELECT d.*, r.* EXCEPT (state, county), (SELECT rate FROM throughput) AS average_ors_per_person_per_day
            FROM deadlines d LEFT JOIN ratios r ON {sql.skew_join_condition("d", "r", "county")} AND {state_condition}""",
        "effort": f"""
            SELECT *, year(ooc_review_date) AS ooc_review_year, double({workdays_expr}) AS analyst_workdays_per_parcel,
                if(ooc_review_date <= {sql.literal(rules.year_end)},
                    {workdays_left(settings)}, {rules.workdays_per_year}) AS workdays_in_year
            FROM sized""",
        "report": f"SELECT {', '.join(LAYOUTS[category])} FROM effort",
    }


def _build_event_ctes(track: ReviewTrack, rules: ReviewRules) -> Ctes:
    dated_milestones = f"""milestones WHERE start_date IS NOT NULL
        AND {sql.is_any("schedule_name", PRODUCTION)} AND {sql.is_any("milestone", track.milestone)}"""
    if not track.by_clearance:
        return {
            "events": f"SELECT DISTINCT well_uid, start_date, dev_run, dev_run_start FROM {dated_milestones}"
        }
    closed_status_expr = sql.lookup_prefix(
        "clearance_status", dict.fromkeys(rules.closed_clearance_prefixes, "closed")
    )
    return {
        "clearances": f"""
            SELECT DISTINCT well_uid, clearance_run FROM wells
            WHERE clearance_status IS NOT NULL AND {closed_status_expr} IS NULL""",
        "events": f"""
            SELECT m.well_uid, start_date, clearance_run AS dev_run, start_date AS dev_run_start
            FROM (SELECT DISTINCT well_uid, start_date FROM {dated_milestones}) m
            JOIN clearances c ON {sql.skew_join_condition("m", "c", "well_uid")}""",
    }


def _deadlines(track: ReviewTrack, settings: Settings) -> Ctes:
    counties = settings.land.counties_except(settings.reviews.unlisted_counties)

    def subtract_lead_time(lead_time: LeadTime) -> str:
        return f"date_sub(add_months(earliest.start_date, {-lead_time.months}), {lead_time.days})"

    return {
        "crossings": f"""
            SELECT well_uid, gis_link, min(lower(rtrim(well_stage))) AS stage FROM well_intersects
            WHERE {sql.is_any("layer", PARCEL_LAYER)} AND NOT {sql.contains_ignore_case("well_stage", ABANDONED)}
                AND gis_link IS NOT NULL
            GROUP BY well_uid, gis_link""",
        "touched": f"""
            SELECT well_uid, well_name, gis_link, stage FROM unit_reach LEFT JOIN crossings USING (well_uid, gis_link)
            UNION ALL
            SELECT w.well_uid, well_name, gis_link, stage
            FROM crossings c JOIN wells_in_scope w ON {sql.skew_join_condition("c", "w", "well_uid")}
            WHERE {settings.reviews.include_out_of_unit}""",
        "contacts": f"""
            SELECT {sql.review_parcel_number("gis_link")} AS parcel_number, gis_link, well_name, stage, e.*
            FROM touched t JOIN events e ON {sql.skew_join_condition("t", "e", "well_uid")}
            DISTRIBUTE BY parcel_number""",
        "reviewed": f"""
            SELECT parcel_number,
                {sql.distinct_list("gis_link")} AS unmodified_parcels,
                {sql.distinct_list("well_name")} AS wells,
                {sql.distinct_list("start_date")} AS dates,
                sort_array(collect_set(dev_run)) AS runs,
                size(collect_set({sql.lookup("stage", STAGE_LABELS, sql.literal(NOT_CROSSED))})) AS kinds,
                min(struct(start_date, well_name IS NULL, well_name, dev_run IS NULL, dev_run,
                    dev_run_start IS NULL, dev_run_start)) AS earliest
            FROM contacts GROUP BY parcel_number""",
        "deadlines": f"""
            SELECT parcel_number, unmodified_parcels, wells, dates,
                {sql.lookup_prefix("parcel_number", {county.prefix: county.state for county in counties})} AS state,
                {sql.lookup_prefix("parcel_number", {county.prefix: county.name for county in counties})} AS county,
                {sql.comma_list("flatten(array_repeat(runs, kinds))")} AS devruns,
                earliest.start_date AS earliest_date, earliest.well_name AS earliest_well,
                earliest.dev_run AS earliest_devrun, earliest.dev_run_start AS earliest_devrun_date,
                {subtract_lead_time(track.review_lead)} AS ooc_review_date,
                {subtract_lead_time(track.target_lead)} AS short_term_target_review_date
            FROM reviewed""",
    }


def _ratios(category: str, settings: Settings) -> Ctes:
    rules = settings.ownership
    record_type_filter = sql.is_any if category == WBCO else sql.is_other_than
    return {
        "tract_rights": f"""
            SELECT tract_id, count(owner_id) AS rights FROM ownership_rights
            WHERE unit_formation = {rules.target_formation} AND owner_name IS NOT NULL
                AND {record_type_filter("record_type", *rules.drilling_record_types)}
            GROUP BY tract_id""",
        "link_rights": f"""
            SELECT explode(parcel_ids) AS parcel_id, rights FROM tracts JOIN tract_rights USING (tract_id)
            WHERE NOT {sql.ends_with("tract_name", rules.apportionment_marker)}""",
        "county_rights": f"""
            SELECT state, county, sum(rights) AS rights, count(DISTINCT gis_link) AS parcel_count
            FROM link_rights l JOIN parcels p ON {sql.skew_join_condition("l", "p", "parcel_id")}
            WHERE gis_link IS NOT NULL AND {sql.is_in("county", (county.name for county in settings.land.counties))}
            GROUP BY state, county""",
        "named_tracts": f"""
            SELECT state, county, sum(coalesce(array_size(parcel_ids), 0)) AS links FROM tracts
            WHERE {sql.is_any("tract_status", rules.complete_status)}
            GROUP BY state, county, tract_name""",
        "mean_links": f"""
            SELECT state, county, {sql.rounded_quotient("sum(links)", "count(*)", 9, 5)} AS mean FROM named_tracts
            GROUP BY state, county""",
        "factored": f"""
            SELECT state, county, rights, parcel_count, coalesce({sql.rounded_quotient("1", "mean", 6, 5)},
                CAST({sql.literal(rules.default_tract_factor)} AS DECIMAL(6, 5))) AS mt_factor
            FROM county_rights LEFT JOIN mean_links USING (state, county)""",
        "ratios": f"""
            SELECT state, county, rights AS ownership_rights_count, mt_factor,
                {sql.rounded_quotient("rights", "parcel_count", 8, 5)} AS average_ors_per_parcel,
                {sql.rounded_quotient("mt_factor * rights", "parcel_count", 9, 5)} AS adjusted_ors_need_per_parcel
            FROM factored""",
    }


def _build_throughput_ctes(category: str, settings: Settings) -> Ctes:
    rules = settings.staff
    drilling_types = settings.ownership.drilling_record_types
    return {
        "daily_rates": f"""
            SELECT created_by_id, count(*) div count(DISTINCT date(created_at)) AS daily_rate FROM ownership_rights
            WHERE created_at > {sql.literal(rules.counted_after)}
                AND {"true" if category == WBCO else sql.is_other_than("record_type", *drilling_types)}
            GROUP BY created_by_id""",
        "throughput": f"""
            SELECT {sql.rounded_quotient("sum(daily_rate)", "count(*)", 6, 2)} AS rate
            FROM daily_rates JOIN staff ON created_by_id = user_id
            WHERE {sql.contains_ignore_case("job_title", rules.analyst_title_word)}
                AND {sql.is_other_than("user_name", *rules.throughput_excluded_names)}""",
    }
