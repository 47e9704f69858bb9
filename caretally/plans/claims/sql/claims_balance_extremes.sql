WITH placed AS (
    SELECT
        claim_id,
        row_number() OVER (ORDER BY due_insurance DESC NULLS LAST, due_patient DESC NULLS LAST, claim_id) AS place,
        account, due_insurance, due_patient
    FROM {{typed_claims}}
)
SELECT 'head' AS side, * FROM placed WHERE place <= 10
UNION ALL
SELECT 'tail', * FROM placed WHERE place > (SELECT count(*) FROM claims) - 5
