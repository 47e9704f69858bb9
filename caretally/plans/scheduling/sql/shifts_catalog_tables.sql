SELECT unnest(['managed', 'external']) AS table_kind, *
FROM (
    SELECT strftime(shift_start_date, '%Y-%m') AS month, count(*) AS shift_count, sum(hours) AS total_hours
    FROM {{timed_shifts}} GROUP BY ALL
)
