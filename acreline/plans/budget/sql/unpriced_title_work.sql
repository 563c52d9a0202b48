-- uses: budget_rows
SELECT
    budget_type, state, county, dev_year, title_order_action,
    if(dev_year IS NULL, 'no date', if(county IS NULL, 'no county', 'no forecast')) AS reason,
    count(*) AS parcel_count,
    sum(coalesce(parcel_acreage, 0))::DECIMAL(28, 6) AS acres
FROM (SELECT *, year(earliest_dev_date)::INTEGER AS dev_year FROM budget_rows)
WHERE action_price IS NULL
GROUP BY ALL
