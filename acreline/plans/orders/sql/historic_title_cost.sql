SELECT
    state, county, order_type, order_count,
    (sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) * 0.01)::DECIMAL(18, 2) AS mean_cost
FROM (
    SELECT state, county, kind AS order_type, count(*) AS order_count, (100 * sum(title_cost))::BIGINT AS cents
    FROM title_orders o
    JOIN (VALUES ('Standup Title Opinion'), ('Standup Abstract')) AS kinds (kind)
        ON rtrim(o.order_type, ' ') ILIKE kind
    WHERE date_ordered > DATE '2020-01-01' AND title_cost IS NOT NULL
    GROUP BY state, county, kind
)
