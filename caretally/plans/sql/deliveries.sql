-- Each delivery of a payment message, with its body as advice if that is one valid JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS advice
FROM payment_events
