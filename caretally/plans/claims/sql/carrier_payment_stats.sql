SELECT
    primary_carrier, claim_class, count(*) AS claim_count, count(secondary_code) AS secondary_count,
    count(*) FILTER (due_insurance > 0) AS owing_count,
    coalesce(sum(due_insurance) FILTER (due_insurance > 0), 0) AS owed,
    min(total_payments) AS min_payment, max(total_payments) AS max_payment,
    avg(total_payments) AS mean_payment, stddev_samp(total_payments) AS std_payment
FROM {{typed_claims}}
GROUP BY ALL
HAVING count(*) > 1
