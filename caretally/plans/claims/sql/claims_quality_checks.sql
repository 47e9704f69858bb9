WITH checked AS (
    SELECT
        account IS NULL AS account_null,
        service_date IS NULL AS service_date_invalid,
        charge IS NULL AS charge_invalid,
        charge <= 0 AS charge_not_positive,
        paid_date < service_date AS paid_before_service,
        account IS NOT NULL AND service_date IS NOT NULL AND cpt_code IS NOT NULL
            AND count(*) OVER (PARTITION BY account, service_date, cpt_code) > 1 AS duplicate_service,
        location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM facilities) AS unknown_location,
        cpt_code IS NOT NULL AND cpt_code NOT IN (SELECT cpt_code FROM fee_schedule) AS unknown_code
    FROM {{typed_claims}}
), counted AS (
    SELECT rule_name, checked_rows, failed_rows
    FROM (SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM checked)
    UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))
    UNION ALL
    SELECT 'orphan_payment', count(*), count(claim_id) FILTER (claim_id NOT IN (SELECT claim_id FROM claims))
    FROM payment_events
)
SELECT *, failed_rows = 0 AS passed FROM counted
