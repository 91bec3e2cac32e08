-- uses: land_new_invoices
SELECT * FROM wl_lines
UNION ALL BY NAME
SELECT * EXCLUDE (invref, response_id, position) FROM land_new_invoices
