WITH RECURSIVE steps AS (
    SELECT user_id AS below, reports_to_id AS above FROM staff WHERE reports_to_id IN (SELECT user_id FROM staff)
),
line AS (
    FROM steps
    UNION
    SELECT line.below, steps.above FROM line JOIN steps ON steps.below = line.above
),
entered AS (SELECT DISTINCT right_id, created_by_id FROM ownership_rights WHERE created_at > TIMESTAMP '2021-01-01'),
team AS (FROM line UNION SELECT user_id, user_id FROM staff)
SELECT
    user_id,
    (SELECT count(*) FROM line WHERE below = user_id AND above <> user_id) AS superior_count,
    (SELECT count(*) FROM line WHERE above = user_id AND below <> user_id) AS subordinate_count,
    EXISTS (FROM line WHERE above = user_id AND below = user_id) AS in_loop,
    (SELECT count(*) FROM entered WHERE created_by_id = user_id) AS own_rights,
    (SELECT count(*) FROM team JOIN entered ON created_by_id = below WHERE above = user_id) AS team_rights
FROM staff
