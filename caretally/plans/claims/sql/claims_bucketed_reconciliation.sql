SELECT
    claim_id, count(*) AS message_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS remitted, total_payments,
    coalesce(abs(remitted - total_payments) < 0.005, false) AS balanced
FROM claims JOIN {{messages}} USING (claim_id)
GROUP BY claim_id, total_payments
