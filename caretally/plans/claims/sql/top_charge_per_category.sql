WITH charged AS (SELECT claim_id, category, cpt_code, charge FROM {{typed_claims}} JOIN fee_schedule USING (cpt_code))
SELECT * FROM charged c WHERE charge = (SELECT max(charge) FROM charged WHERE category = c.category)
