WITH bonuses AS (
    SELECT first_name, last_name, if(isnan(bonus), NULL, bonus) AS bonus FROM staff_bonus
)
SELECT *, round_even(bonus * location_percentage / 100 * 100, 0) / 100 AS bonus_distributed
FROM {{location_contribution}} LEFT JOIN bonuses USING (first_name, last_name)
