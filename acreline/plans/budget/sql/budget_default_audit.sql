-- uses: budget_rows
WITH missing AS (
    SELECT budget_type AS policy, order_id IS NULL AS has_no_order, false AS parcel_budget_key, COLUMNS([
        'parcel_number', 'state', 'county', 'wellbore_statuses', 'parcel_acreage', 'split_parcel_acreages',
        'title_needed', 'title_rank_available', 'title_quality', 'title_tracker_type', 'certifier',
        'title_tracker_status', 'unmodified_parcels', 'wells', 'devruns', 'business_plan_year',
        'business_plan_year_formula_checker', 'hz_dates', 'title_order_action', 'title_order_action_macro',
        'cost_type', 'projected_costs', 'in_flight_costs', 'paid_title_costs', 'consolidated_costs',
        'dollar_spend_date', 'dollar_spend_date_year', 'actual_title_cost', 'estimated_title_cost',
        'in_all_purpose_table', 'wrp_status', 'title_workflow_rank', 'budget_type', 'heirship_cost',
        'heirship_cost_incl_tc'
    ]) IS NULL, COLUMNS('^(earliest_|lbf_|sandbox_lbf_)') IS NULL
    FROM (SELECT * FROM budget_rows WHERE budget_type <> 'Medium Low')
), cells AS (
    SELECT *, starts_with(column_name, 'dollar_spend_date') AS is_spend_date
    FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (policy, has_no_order)) INTO NAME column_name VALUE is_null)
)
SELECT
    policy AS budget_type,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (if(is_spend_date, has_no_order AND NOT is_null, is_null)) AS defaulted,
    count(*) FILTER (is_spend_date AND is_null) AS still_null
FROM cells
GROUP BY policy, column_name
