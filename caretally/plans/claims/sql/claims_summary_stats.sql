WITH listed AS (
    SELECT unnest(['total_payments', 'due_patient', 'due_insurance', 'payment_1', 'payment_2', 'payment_3',
                   'payment_last']) AS column_name
), amounts AS (
    UNPIVOT (SELECT COLUMNS('^(total_payments|due_.*|payment_.*)$') FROM {{typed_claims}})
    ON COLUMNS(*) INTO NAME column_name VALUE amount
)
SELECT
    column_name, count(amount) AS value_count, avg(amount) AS mean_value, stddev_samp(amount) AS std_dev,
    min(amount) AS min_value, quantile_disc(amount, 0.25) AS p25, quantile_disc(amount, 0.5) AS p50,
    quantile_disc(amount, 0.75) AS p75, max(amount) AS max_value
FROM listed LEFT JOIN amounts USING (column_name)
GROUP BY ALL
