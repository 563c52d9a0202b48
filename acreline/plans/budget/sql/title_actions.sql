-- uses: parcel_grades
WITH needs AS (
    UNPIVOT (
        SELECT
            parcel_number,
            title_rank_available,
            CASE
                WHEN tier < 3 THEN if(parcel_acreage < 5 AND left(parcel_number, 2) <> '54', 3, 1)
                WHEN parcel_acreage >= 5 THEN 2
                ELSE if(in_all_purpose_table = 'Yes', 3, 4)
            END AS "Current (Reduced)",
            if(tier = 3, 2, 1) AS "Ideal",
            least("Current (Reduced)", 3) AS "Medium",
            if(tier = 1 OR (tier = 2 AND left(parcel_number, 2) = '54'), 1, 3) AS "Medium Low"
        FROM parcel_grades
    ) ON "Current (Reduced)", "Ideal", "Medium", "Medium Low" INTO NAME budget_type VALUE title_needed
)
SELECT
    parcel_number,
    budget_type,
    title_needed,
    CASE
        WHEN title_needed >= title_rank_available THEN 'No Title Needed'
        WHEN title_rank_available = 2 THEN 'Upgrade Abstract to Opinion'
        ELSE ['Order Standup Opinion', 'Order Standup Abstract', 'Order Targeted Scope Abstract'][title_needed]
    END AS title_order_action,
    CASE split_part(title_order_action, ' ', 1) WHEN 'No' THEN 'None' WHEN 'Order' THEN 'New' ELSE 'Upgrade' END
        AS title_order_action_macro
FROM needs
