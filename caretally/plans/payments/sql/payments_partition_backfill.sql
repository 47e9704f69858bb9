SELECT
    message_id, posted_at::DATE AS posted_on, carrier, amount,
    if(posted_at >= '2024-09-01', 'backfill', 'first') AS loaded_by
FROM {{messages}}
WHERE posted_at >= '2024-09-01' OR enqueued_at < posted_at::DATE + INTERVAL 1 DAY
