-- uses: analyst_daily_rates
SELECT
    category,
    count(daily_rate) AS analysts,
    try_cast((200 * sum(daily_rate)::BIGINT + analysts) // nullif(2 * analysts, 0) * 0.01 AS DECIMAL(6, 2))
        AS average_ors_per_person_per_day
FROM (VALUES ('TIL'), ('WBCO')) AS categories (category)
LEFT JOIN analyst_daily_rates USING (category)
GROUP BY category
