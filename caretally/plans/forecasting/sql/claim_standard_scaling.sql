SELECT
    claim_id, is_training,
    (COLUMNS('^(charge|units|allowed|total_payments)$')
        - avg(COLUMNS('^(charge|units|allowed|total_payments)$')) FILTER (is_training) OVER ())
    / coalesce(nullif(
        stddev_pop(COLUMNS('^(charge|units|allowed|total_payments)$')) FILTER (is_training) OVER (), 0
    ), 1) AS "\1_scaled"
FROM (SELECT *, paid_date IS NOT NULL AS is_training FROM {{typed_claims}})
