WITH firms AS (
    SELECT
        certifier,
        year(date_ordered)::INTEGER AS order_year,
        count(*) AS order_count,
        count(*) FILTER (date_received >= date_ordered) AS delivered,
        count(*) FILTER (date_received >= date_ordered AND date_received > due_date) AS late,
        list_sort(list(date_received - date_ordered) FILTER (date_received >= date_ordered)) AS turnarounds,
        sum(title_cost) FILTER (title_cost > 0 AND estimated_cost > 0) AS cost,
        sum(estimated_cost) FILTER (title_cost > 0 AND estimated_cost > 0) AS estimate
    FROM title_orders
    WHERE certifier IS NOT NULL AND date_ordered IS NOT NULL
    GROUP BY certifier, order_year
)
SELECT
    certifier, order_year, order_count, delivered, late,
    turnarounds[(delivered + 1) // 2]::INTEGER AS median_days,
    turnarounds[(9 * delivered + 9) // 10]::INTEGER AS p90_days,
    cost::DOUBLE / estimate::DOUBLE AS cost_ratio
FROM firms
