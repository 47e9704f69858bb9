WITH compared AS (
    SELECT
        claim_id, primary_carrier, count(message_id) AS message_count,
        bool_or(carrier = primary_carrier) AS some_equal, bool_or(carrier <> primary_carrier) AS some_differ,
        bool_or(message_id IS NOT NULL AND (carrier = primary_carrier) IS NULL) AS some_unknown
    FROM claims LEFT JOIN {{messages}} USING (claim_id)
    GROUP BY ALL
)
SELECT
    claim_id, primary_carrier, message_count,
    CASE WHEN some_equal THEN true WHEN NOT some_unknown THEN false END AS any_primary,
    CASE WHEN some_differ THEN true WHEN NOT some_unknown THEN false END AS any_other,
    NOT any_other AS all_primary, NOT any_primary AS all_other
FROM compared
