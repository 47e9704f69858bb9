SELECT
    message_id, account, amount,
    (sum(amount) OVER in_order)::DECIMAL(22, 2) AS running_total,
    avg(amount) OVER (in_order ROWS 2 PRECEDING) AS moving_mean,
    (sum(amount) OVER whole)::DECIMAL(22, 2) AS account_total,
    min(amount) OVER whole AS account_min, max(amount) OVER whole AS account_max,
    stddev_samp(amount) OVER whole AS account_std
FROM {{messages}}
WHERE account IS NOT NULL AND posted_at IS NOT NULL AND amount IS NOT NULL
WINDOW whole AS (PARTITION BY account), in_order AS (PARTITION BY account ORDER BY posted_at, message_id)
