-- uses: months, link_candidates
SELECT m.month, c.product_imei, c.entity_id, c.entity, c.sim, c.date_added
FROM link_candidates c
JOIN months m
  ON c.date_added < m.month_end AND m.month_end < coalesce(c.date_removed, TIMESTAMP '2100-12-31')
WHERE c.product_imei IS NOT NULL
