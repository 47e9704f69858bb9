WITH silver AS (
    FROM {{typed_claims}}
    WHERE account IS NOT NULL AND service_date IS NOT NULL AND charge IS NOT NULL
    QUALIFY claim_id = max(claim_id) OVER (PARTITION BY account, service_date, charge, cpt_code, provider)
)
SELECT
    strftime(service_date, '%Y-%m') AS month, primary_carrier,
    count(*) AS claim_count, count(*) - count(paid_date) AS open_count, sum(charge) AS charges,
    coalesce(sum(total_payments), 0) AS payments, avg(paid_date - service_date) AS mean_days_to_paid
FROM silver
GROUP BY ALL
