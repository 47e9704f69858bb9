SELECT
    claim_id, primary_carrier, total_payments,
    row_number() OVER (PARTITION BY primary_carrier ORDER BY total_payments NULLS FIRST, claim_id) AS carrier_position,
    rank() OVER (PARTITION BY primary_carrier ORDER BY total_payments NULLS FIRST) AS carrier_rank,
    dense_rank() OVER (PARTITION BY primary_carrier ORDER BY total_payments NULLS FIRST) AS carrier_dense,
    (ntile(4) OVER (PARTITION BY primary_carrier ORDER BY total_payments NULLS FIRST, claim_id))::INT
        AS carrier_quartile,
    row_number() OVER (ORDER BY total_payments NULLS FIRST, claim_id) AS overall_position,
    rank() OVER (ORDER BY total_payments NULLS FIRST) AS overall_rank,
    dense_rank() OVER (ORDER BY total_payments NULLS FIRST) AS overall_dense
FROM {{typed_claims}}
