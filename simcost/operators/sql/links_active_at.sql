-- uses: months
SELECT l.*, m.month
FROM product_entity_linker l
JOIN months m
  ON l.date_added < m.month_end AND m.month_end < coalesce(l.date_removed, TIMESTAMP '2100-12-31')
WHERE l.product_imei IS NOT NULL
