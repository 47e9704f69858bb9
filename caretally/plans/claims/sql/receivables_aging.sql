WITH bands (band, first_day, last_day) AS (
    VALUES ('0-30', 0, 30), ('31-60', 31, 60), ('61-90', 61, 90), ('91-180', 91, 180), ('181+', 181, NULL)
), open_claims AS (
    SELECT *, DATE '2024-12-31' - service_date AS age FROM {{typed_claims}} WHERE paid_date IS NULL
)
SELECT
    primary_carrier, coalesce(band, 'unknown') AS band, count(*) AS claim_count,
    sum(coalesce(due_patient, 0) + coalesce(due_insurance, 0)) AS balance
FROM open_claims LEFT JOIN bands ON age BETWEEN first_day AND coalesce(last_day, age)
GROUP BY ALL
