SELECT
    category,
    created_by_id,
    count(DISTINCT created_at::DATE) AS active_days,
    count(*) AS rights_created,
    rights_created // active_days AS daily_rate,
    row_number() OVER (PARTITION BY category ORDER BY daily_rate, created_by_id) AS rate_position
FROM ownership_rights
JOIN staff ON user_id = created_by_id
JOIN (VALUES ('TIL'), ('WBCO')) AS categories (category)
    ON category = 'WBCO' OR upper(rtrim(record_type, ' ')) NOT IN ('MINERAL', 'WI')
WHERE created_at > TIMESTAMP '2021-01-01'
    AND job_title ILIKE '%title%'
    AND lower(rtrim(user_name, ' ')) NOT IN (
        'wynna skellovar', 'odo frennimark (inactive)', 'liss harrowmeld (inactive)', 'corvin ashgrell'
    )
GROUP BY category, created_by_id
