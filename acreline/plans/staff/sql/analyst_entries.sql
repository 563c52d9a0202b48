-- uses: staff_taskforces
-- The rights that count towards a team analyst's productivity.
SELECT created_by_id, created_at, staff.user_name, job_title, contact_status, active_status, reports_to, taskforce
FROM staff
JOIN staff_taskforces USING (user_id)
JOIN ownership_rights ON created_by_id = user_id
WHERE upper(rtrim(record_type, ' ')) IN ('MINERAL', 'WI')
    AND created_at > TIMESTAMP '2021-01-01'
    AND job_title ILIKE '%title%'
    AND rtrim(staff.user_name, ' ') NOT ILIKE '%Skellovar'
