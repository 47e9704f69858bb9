WITH seen AS (
    SELECT account, min(load_run) AS load_run
    FROM (SELECT patient AS account, 1 AS load_run FROM patient_cases UNION ALL SELECT account, 2 FROM claims)
    WHERE account IS NOT NULL
    GROUP BY ALL
)
SELECT account, 99 + row_number() OVER (ORDER BY load_run, account) AS account_key, load_run FROM seen
