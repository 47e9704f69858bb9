SELECT
    grouping(primary_carrier, claim_class, provider_category)::INT AS rolled_up,
    primary_carrier, claim_class, provider_category,
    count(*) AS claim_count, count(DISTINCT account) AS account_count, coalesce(sum(total_payments), 0) AS payments
FROM {{typed_claims}}
GROUP BY CUBE (primary_carrier, claim_class, provider_category)
HAVING claim_count > 0
