-- For each closed day, its figures over the messages that came on time, and over all its messages.
WITH timed AS (
    SELECT
        *, posted_at > max(posted_at) OVER (ORDER BY enqueued_at) - INTERVAL 24 HOURS AS on_time,
        posted_at::DATE + INTERVAL 48 HOURS <= max(posted_at) OVER () AS is_closed
    FROM {{messages}}
    WHERE posted_at IS NOT NULL
)
SELECT
    posted_at::DATE AS posted_on, count(*) FILTER (on_time) AS least_count, count(*) AS greatest_count,
    coalesce(sum(amount) FILTER (amount > 0 AND on_time), 0) AS least_received,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS greatest_received
FROM timed
WHERE is_closed
GROUP BY ALL
