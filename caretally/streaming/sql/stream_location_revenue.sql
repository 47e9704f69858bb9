SELECT
    location_id, strftime(posted_at, '%Y-%m') AS month, count(*) AS message_count,
    count(*) FILTER (amount < 0) AS refund_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_amount
FROM {{messages}} LEFT JOIN claims USING (claim_id)
GROUP BY ALL
