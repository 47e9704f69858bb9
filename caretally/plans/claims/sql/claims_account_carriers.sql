WITH paid AS (
    SELECT account, carrier, count(*) AS message_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS carrier_paid
    FROM {{messages}} GROUP BY ALL
)
SELECT claim_id, carrier, account, message_count, carrier_paid, coalesce(carrier = primary_carrier, false) AS is_primary
FROM claims JOIN paid USING (account)
