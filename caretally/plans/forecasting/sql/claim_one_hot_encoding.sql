WITH cells AS (
    SELECT
        claim_id, paid_date IS NOT NULL AS is_training, unnest([1, 2, 3, 4]) AS column_no,
        unnest(list_transform([claim_class, primary_carrier, cpt_code, provider], lambda x: coalesce(x, 'Unknown')))
            AS category
    FROM {{typed_claims}}
), categories AS (
    SELECT *, (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS hot
    FROM (SELECT DISTINCT column_no, category FROM cells WHERE is_training)
)
SELECT
    claim_id, (SELECT count(*) FROM categories)::INT AS width,
    coalesce(list(hot ORDER BY hot) FILTER (hot IS NOT NULL), []) AS hot_positions
FROM cells LEFT JOIN categories USING (column_no, category)
GROUP BY claim_id
