WITH month_ends AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(date_ordered)), DATE '2023-05-01', INTERVAL 1 MONTH)
    )) AS month_end
    FROM title_orders
)
SELECT
    state, county, month_end,
    count(*) AS open_orders,
    count(*) FILTER (due_date < month_end) AS overdue_orders,
    sum(coalesce(estimated_cost, 0))::DECIMAL(28, 2) AS committed_cost
FROM title_orders
JOIN month_ends ON date_ordered <= month_end
WHERE date_received > month_end OR (date_received IS NULL AND rtrim(order_status, ' ') ILIKE 'Title Ordered')
GROUP BY state, county, month_end
