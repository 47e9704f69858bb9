SELECT
    date_trunc('hour', posted_at) AS window_start, carrier, count(*) AS message_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_amount, max(amount) AS largest_amount
FROM {{messages}}
WHERE posted_at IS NOT NULL
GROUP BY ALL
