-- uses: invoice_catalog
SELECT supplier, month, invref
FROM invoice_catalog c
WHERE chosen
  AND NOT EXISTS (SELECT 1 FROM wl_lines l WHERE l.supplier = c.supplier AND l.invoice_month = c.month)
