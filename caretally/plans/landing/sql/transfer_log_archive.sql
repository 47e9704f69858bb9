SELECT line_text, count(*) AS copies
FROM (
    SELECT unnest(if(pieces[-1] = '', array_pop_back(pieces), pieces)) AS line_text
    FROM (
        SELECT regexp_split_to_array(file_text, '\r\n|\r|\n') AS pieces
        FROM landing_files WHERE file_name GLOB 'transfer_*.log'
    )
)
GROUP BY ALL
