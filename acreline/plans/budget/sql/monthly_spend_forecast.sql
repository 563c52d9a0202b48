-- uses: title_costs, budget_timing
SELECT
    *,
    sum(projected + in_flight + incurred) OVER (PARTITION BY budget_type ORDER BY spend_month NULLS LAST)
        ::DECIMAL(28, 2) AS running_total
FROM (
    SELECT
        budget_type,
        date_trunc('month', dollar_spend_date)::DATE AS spend_month,
        count(*) AS parcel_count,
        coalesce(sum(consolidated_costs) FILTER (cost_type = 'Projected'), 0)::DECIMAL(28, 2) AS projected,
        coalesce(sum(consolidated_costs) FILTER (cost_type = 'In-flight'), 0)::DECIMAL(28, 2) AS in_flight,
        coalesce(sum(consolidated_costs) FILTER (cost_type = 'Incurred'), 0)::DECIMAL(28, 2) AS incurred
    FROM title_costs
    JOIN budget_timing USING (parcel_number)
    GROUP BY budget_type, spend_month
)
