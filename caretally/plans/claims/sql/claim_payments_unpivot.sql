SELECT claim_id, slot, account, amount
FROM {{typed_claims}} UNPIVOT (amount FOR slot IN (payment_1, payment_2, payment_3, payment_last))
