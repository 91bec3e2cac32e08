-- uses: itemised_charges, sim_monthly_charges
SELECT supplier, month, sim_key, count(DISTINCT product_imei) AS devices,
       min(product_imei) AS first_imei, max(product_imei) AS last_imei,
       count(DISTINCT entity) FILTER (product_imei IS NOT NULL) AS owners,
       coalesce(sum(i.total), 0) AS attributed, c.total AS billed, attributed - c.total AS overstated
FROM itemised_charges i JOIN sim_monthly_charges c USING (supplier, month, sim_key)
GROUP BY supplier, month, sim_key, c.total
HAVING count(DISTINCT product_imei) > 1
