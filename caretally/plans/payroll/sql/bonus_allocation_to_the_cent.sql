WITH sites AS (
    SELECT first_name, last_name, month, location_id, sum(hours) AS location_hours,
           sum(round_even(hours * 100, 0)::HUGEINT) AS weight,
           nullif(sum(weight) OVER (PARTITION BY first_name, last_name, month), 0) AS whole
    FROM {{payroll_lines}}
    WHERE coalesce(lower(pay_code), '') NOT IN ('bonus', 'call back', 'expenses')
      AND month IS NOT NULL AND location_id IS NOT NULL
    GROUP BY first_name, last_name, month, location_id
), bonuses AS (
    SELECT first_name, last_name, round_even(bonus * 100, 0)::HUGEINT AS cents,
           (row_number() OVER (PARTITION BY first_name, last_name ORDER BY bonus))::INT AS bonus_no
    FROM staff_bonus
    WHERE NOT isnan(bonus)
), quotas AS (
    SELECT *, cents * weight * sign(whole) AS dividend,
           (dividend % abs(whole) + abs(whole)) % abs(whole) AS remainder,
           (dividend - remainder) // abs(whole) AS quota
    FROM sites JOIN bonuses USING (first_name, last_name)
)
SELECT
    first_name, last_name, bonus_no, month, location_id, location_hours,
    (cents::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2) AS bonus,
    (
        (quota + (row_number() OVER by_remainder <= cents - sum(quota) OVER parts)::INT)::DECIMAL(22, 0) * 0.01
    )::DECIMAL(22, 2) AS bonus_distributed
FROM quotas
WINDOW parts AS (PARTITION BY first_name, last_name, month, bonus_no),
       by_remainder AS (PARTITION BY first_name, last_name, month, bonus_no ORDER BY remainder DESC, location_id)
