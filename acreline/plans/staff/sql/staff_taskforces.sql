WITH leads (name, team) AS (VALUES
    ('Ysen Brannowick', 'WBCO Taskforce'), ('Tavi Quillondar', 'Bullpen Taskforce'),
    ('Merrin Oskavel', 'TIL Taskforce'), ('Pell Drustane', 'Payments Taskforce'),
    ('Ilvy Carrowmere', 'Requests Taskforce')
),
rules (priority, on_manager, name, team) AS (
    FROM (VALUES
        (1, true, 'Orla Venmarrow', 'Title Team Leaders'), (1, true, 'Dask Hollerin', 'Title Team Leaders'),
        (2, false, 'Nessa Vorlindt', 'TIL Taskforce'), (2, false, 'Corvin Ashgrell', 'Requests Taskforce'),
        (2, false, 'Ebba Thrennick', 'Requests Taskforce'), (3, true, 'Zev Tolmarrin', 'Title Admin Taskforce')
    )
    UNION ALL SELECT 2, false, * FROM leads
    UNION ALL SELECT 3, true, * FROM leads
)
SELECT
    person.user_id,
    person.user_name,
    manager.user_name AS reports_to,
    team AS taskforce,
    CASE upper(rtrim(person.contact_status, ' '))
        WHEN 'TRUE' THEN 'Active' WHEN 'FALSE' THEN 'Inactive' ELSE '<CHECK>'
    END AS active_status
FROM staff person
LEFT JOIN staff manager ON manager.user_id = person.reports_to_id
JOIN rules ON rtrim(if(on_manager, manager.user_name, person.user_name), ' ') ILIKE rules.name
QUALIFY row_number() OVER (PARTITION BY person.user_id ORDER BY priority) = 1
