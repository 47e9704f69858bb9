SELECT claim_id, location_id, facility_name, market, cpt_code, procedure_name, category, list_price, total_payments
FROM claims NATURAL JOIN facilities LEFT JOIN fee_schedule USING (cpt_code)
