-- Claims with real dates and numbers, and null in place of NaN.
SELECT
    claim_id, account, secondary_code, cpt_code, primary_carrier, secondary_carrier,
    claim_class, provider, referrer, location_id, provider_category,
    CASE WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
              AND COLUMNS('_date$') NOT LIKE '%0000%'
         THEN try_strptime(COLUMNS('_date$'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END,
    CASE WHEN regexp_full_match(COLUMNS('^(charge|units|expected|allowed)$'), '-?\d+(\.\d+)?')
         THEN TRY_CAST(COLUMNS('^(charge|units|expected|allowed)$') AS DOUBLE) END,
    CASE WHEN NOT isnan(COLUMNS('^(total_payments|due_.*|payment_.*)$'))
         THEN COLUMNS('^(total_payments|due_.*|payment_.*)$') END
FROM claims
