-- uses: links_active_at, active_owner_links, resolve_owner, enrich_devices
SELECT month, product_imei,
       CASE WHEN eligible IS NULL THEN 'excluded_owner' WHEN owned IS NULL THEN 'demoted' ELSE 'unknown_device' END AS reason,
       count(*) AS active_links
FROM links_active_at
ANTI JOIN enrich_devices USING (month, product_imei)
LEFT JOIN (SELECT DISTINCT month, product_imei, true AS eligible FROM active_owner_links) USING (month, product_imei)
LEFT JOIN (SELECT month, product_imei, true AS owned FROM resolve_owner) USING (month, product_imei)
GROUP BY ALL
