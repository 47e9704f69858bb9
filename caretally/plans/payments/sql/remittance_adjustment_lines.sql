WITH readable AS (SELECT DISTINCT message_id, claim_id, advice FROM {{deliveries}} WHERE advice IS NOT NULL),
lines AS (
    SELECT message_id, unnest(adjustments) AS line, (generate_subscripts(adjustments, 1) - 1)::INT AS line_index
    FROM (SELECT message_id, json_extract(advice, '$.adjustments[*]') AS adjustments FROM readable)
)
SELECT
    message_id, line_index, claim_id, json_extract_string(advice, '$.payer.plan') AS payer_plan,
    json_extract_string(line, '$.code') AS code,
    TRY_CAST(json_extract_string(line, '$.amount') AS DECIMAL(12, 2)) AS adjustment
FROM readable LEFT JOIN lines USING (message_id)
