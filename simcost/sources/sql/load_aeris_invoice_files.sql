-- uses: invoice_data_lines
SELECT file_path, line_no, invoice_month,
       cells[list_position(header, 'IMSI')] AS imsi,
       cells[list_position(header, 'ICCID')] AS iccid,
       cells[list_position(header, 'RATE PLAN NAME')] AS rate_plan_name,
       cells[list_position(header, 'POOL NAME')] AS pool_name,
       cells[list_position(header, 'HOME ZONE')] AS home_zone,
       cells[list_position(header, 'ZONE_NAME')] AS zone_name,
       cells[list_position(header, 'BILL STATUS')] AS bill_status,
       CAST(cells[list_position(header, 'TOTAL DEVICE CHARGES')] AS DECIMAL(18, 6)) AS total_device_charges,
       CAST(cells[list_position(header, 'TOTAL MONTHLY CHARGES')] AS DECIMAL(18, 6)) AS total_monthly_charges,
       CAST(cells[list_position(header, 'BILL TOTAL TRAFFIC CHARGES')] AS DECIMAL(18, 6)) AS bill_total_traffic_charges,
       CAST(cells[list_position(header, 'BILL SMS MT TRAFFIC CHARGES')] AS DECIMAL(18, 6)) AS bill_sms_mt_traffic_charges,
       CAST(cells[list_position(header, 'BILL SMS MO TRAFFIC CHARGES')] AS DECIMAL(18, 6)) AS bill_sms_mo_traffic_charges,
       CAST(cells[list_position(header, 'BILL PKT KB')] AS DECIMAL(18, 6)) AS bill_pkt_kb,
       CAST(cells[list_position(header, 'BILL SMS MT MSGS')] AS BIGINT) AS bill_sms_mt_msgs,
       CAST(cells[list_position(header, 'BILL SMS MO MSGS')] AS BIGINT) AS bill_sms_mo_msgs
FROM invoice_data_lines
WHERE is_good AND supplier = 'Aeris'
