-- uses: budget_earliest_events, best_title
SELECT
    parcel_number,
    if(y <= 2021, y, if(y <= 2024, 2022, y - 3)) AS business_plan_year,
    if(y <= 2021, 1, if(y <= 2024, 2, 3)) AS business_plan_year_formula_checker,
    CASE
        WHEN order_id IS NOT NULL THEN spend_date
        WHEN y IS NOT NULL THEN greatest(TIMESTAMP '2023-06-01', earliest_dev_date - 1095)
    END AS dollar_spend_date,
    year(dollar_spend_date)::INTEGER AS dollar_spend_date_year
FROM (SELECT *, year(earliest_dev_date)::INTEGER AS y FROM budget_earliest_events)
LEFT JOIN best_title USING (parcel_number)
