WITH procedures AS (
    SELECT cpt_code, category, procedure_name, count(*) AS claim_count,
           sum(total_payments::VARCHAR::DECIMAL(28, 2) * 100)::HUGEINT / count(*) AS mean_cents
    FROM {{typed_claims}} JOIN fee_schedule USING (cpt_code)
    WHERE total_payments IS NOT NULL
    GROUP BY ALL
)
SELECT
    cpt_code, category, (row_number() OVER (PARTITION BY category ORDER BY mean_cents DESC, cpt_code))::INT AS place,
    procedure_name, claim_count, mean_cents / 100 AS mean_revenue
FROM procedures
QUALIFY place <= 5
