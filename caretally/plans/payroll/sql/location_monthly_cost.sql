SELECT
    location_id, month,
    coalesce(sum(amount) FILTER (kind = 'bonus'), 0) AS hours_bonus,
    coalesce(sum(amount) FILTER (kind = 'award'), 0) AS award_bonus,
    coalesce(sum(amount) FILTER (kind = 'Callback'), 0) AS callback_hours,
    coalesce(sum(amount) FILTER (kind = 'Overtime'), 0) AS overtime_hours
FROM (
    SELECT location_id, month, 'bonus' AS kind, bonus_distributed AS amount FROM {{bonus_allocation_by_hours}}
    UNION ALL
    SELECT location_id, month, 'award', bonus_distributed FROM {{facility_bonus_distribution}}
    UNION ALL
    SELECT facility, strftime(actual_start, '%Y-%m'), work_type, if(isnan(worked_hours), NULL, worked_hours)
    FROM {{working_hours_by_case}}
)
GROUP BY ALL
