-- uses: pivot_item_charges
SELECT *, coalesce(rental, 0) + coalesce(data, 0) + coalesce(sms, 0) AS total FROM pivot_item_charges
