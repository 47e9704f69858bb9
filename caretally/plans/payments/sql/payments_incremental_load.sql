SELECT *, max(enqueued_at) OVER (PARTITION BY load_run) AS mark_after
FROM (
    SELECT message_id, claim_id, posted_at, enqueued_at, amount,
           CASE WHEN enqueued_at < '2024-05-01' THEN 1 WHEN enqueued_at < '2024-09-01' THEN 2 ELSE 3 END AS load_run
    FROM {{messages}}
)
