SELECT previous + 1 AS gap_start, message_id - 1 AS gap_end, gap_end - gap_start + 1 AS missing_count,
       enqueued_at AS resumed_at
FROM (SELECT *, lag(message_id) OVER (ORDER BY message_id) AS previous FROM {{messages}})
WHERE message_id > previous + 1
