SELECT line_id, coalesce(bill_sms_mo_traffic_charges, 0) + coalesce(bill_sms_mt_traffic_charges, 0) AS sms
FROM aeris_lines
