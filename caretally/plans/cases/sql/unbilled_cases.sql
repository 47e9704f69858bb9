SELECT
    case_id, patient, service_date, facility, worked_hours,
    EXISTS (FROM claims WHERE account = c.patient) AS account_known
FROM patient_cases c
WHERE NOT EXISTS (FROM {{typed_claims}} b WHERE b.account = c.patient AND b.service_date = c.service_date)
