WITH typed AS {{typed_claims}},
peers AS (
    SELECT primary_carrier, secondary_carrier, count(*) AS peer_count, avg(total_payments) AS peer_mean_payments
    FROM typed WHERE paid_date IS NOT NULL GROUP BY ALL
)
SELECT claim_id, c.primary_carrier, c.secondary_carrier, coalesce(peer_count, 0) AS peer_count, peer_mean_payments
FROM typed c LEFT JOIN peers p
    ON c.primary_carrier IS NOT DISTINCT FROM p.primary_carrier
    AND c.secondary_carrier IS NOT DISTINCT FROM p.secondary_carrier
WHERE paid_date IS NULL
