-- What every converted copy of the claims must report. Its size in bytes cannot be stated.
SELECT unnest(['parquet', 'parquet', 'orc', 'orc']) AS file_format,
       unnest(['snappy', 'gzip', 'snappy', 'zlib']) AS codec, *
FROM (
    SELECT count(*) AS row_count, count(DISTINCT account) AS account_count,
           coalesce(sum(total_payments), 0) AS payments, 0::BIGINT AS differing_rows
    FROM {{typed_claims}}
)
