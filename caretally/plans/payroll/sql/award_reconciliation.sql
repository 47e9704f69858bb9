WITH entries AS (
    SELECT month, bonus_type, 'awarded' AS figure, total_amount AS amount FROM {{dated_awards}}
    UNION ALL
    SELECT month, bonus_type, 'distributed', bonus_distributed FROM {{facility_bonus_distribution}}
    UNION ALL
    SELECT strftime(effective_date, '%Y-%m'), bonus_type, 'unallocated', total_amount FROM {{unallocated_awards}}
)
SELECT
    month, bonus_type,
    round(sum(if(figure = 'awarded' AND NOT isnan(amount), amount, 0)), 2) AS awarded,
    round(sum(if(figure = 'distributed' AND NOT isnan(amount), amount, 0)), 2) AS distributed,
    round(sum(if(figure = 'unallocated' AND NOT isnan(amount), amount, 0)), 2) AS unallocated,
    round(awarded - distributed - unallocated, 2) AS shortfall
FROM entries
GROUP BY month, bonus_type
