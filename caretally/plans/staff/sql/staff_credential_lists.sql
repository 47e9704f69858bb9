WITH people AS (
    SELECT *, coalesce(list_filter(cleared_sites, lambda site: site IS NOT NULL), []) AS sites FROM staff
)
SELECT
    p.staff_id,
    list_sort(list_distinct(list_transform(coalesce(p.languages, []), lambda x: nullif(lower(trim(x, ' ')), ''))))
        AS language_set,
    list_position(p.sites, p.location_id) - 1 AS home_index,
    len(list_filter(p.sites, lambda site: site = p.location_id))::INT AS home_count,
    CASE WHEN p.location_id IS NULL THEN p.sites
         ELSE [p.location_id] || list_filter(p.sites, lambda site, place: place - 1 IS DISTINCT FROM home_index) END
        AS home_first,
    p.sites[-1] AS last_site,
    array_pop_back(p.sites) AS other_sites,
    list_sort(list_intersect(p.sites, coalesce(m.sites, []))) AS shared_sites,
    list_sort(list_distinct(p.sites || coalesce(m.sites, []))) AS combined_sites
FROM people p LEFT JOIN people m ON m.staff_id = p.manager_id
