SELECT
    cpt_code, procedure_name, category, list_price,
    count(claim_id) AS claim_count, count(DISTINCT account) AS account_count, max(service_date) AS last_service_date,
    avg(charge) AS mean_charge, avg(charge) / nullif(list_price, 0) AS charge_to_list
FROM {{typed_claims}} RIGHT JOIN fee_schedule USING (cpt_code)
GROUP BY cpt_code, procedure_name, category, list_price
