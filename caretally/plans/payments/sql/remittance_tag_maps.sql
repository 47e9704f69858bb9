WITH tagged AS (
    SELECT DISTINCT message_id, coalesce(json_extract(advice, '$.tags')::MAP(VARCHAR, VARCHAR), MAP()) AS given
    FROM {{deliveries}} WHERE advice IS NOT NULL
)
SELECT
    message_id, given['channel'] AS channel, map_contains(given, 'desk') AS has_desk,
    list_sort(list_append(
        list_filter(map_entries(given), lambda entry: entry.key NOT IN ('debug', 'stage')),
        {'key': 'stage', 'value': 'posted'}
    )) AS tags
FROM tagged
