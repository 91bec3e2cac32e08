-- uses: pivot_item_charges
SELECT month, iccid, rental, data, sms FROM pivot_item_charges
