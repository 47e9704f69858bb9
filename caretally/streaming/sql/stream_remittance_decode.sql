SELECT
    message_id, amount, if(advice IS NULL, 'dead_letter', 'decoded') AS route,
    lower(json_extract_string(advice, '$.method')) AS pay_method, json_extract_string(advice, '$.trace') AS trace,
    json_extract_string(advice, '$.payer.plan') AS payer_plan,
    TRY_CAST(json_extract_string(advice, '$.payer.tier') AS INT) AS payer_tier,
    len(json_extract(advice, '$.adjustments[*]'))::INT AS adjustment_count
FROM {{deliveries}}
