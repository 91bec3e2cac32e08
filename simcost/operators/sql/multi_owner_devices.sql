-- uses: active_owner_links
SELECT month, product_imei, count(*) AS candidates, count(DISTINCT entity_id) AS owners,
       count(DISTINCT sim) AS sim_suppliers, list_sort(list_distinct(list(entity))) AS entities
FROM active_owner_links
GROUP BY ALL
HAVING count(*) > 1
