SELECT line_id, invoice_month AS month, imsi, iccid, rate_plan_name AS tariff, pool_name, home_zone,
       zone_name, bill_status, total_monthly_charges AS rental, bill_total_traffic_charges AS data,
       bill_sms_mo_traffic_charges AS sms_mo, bill_sms_mt_traffic_charges AS sms_mt,
       total_device_charges AS total, bill_pkt_kb, bill_sms_mo_msgs, bill_sms_mt_msgs
FROM aeris_lines
