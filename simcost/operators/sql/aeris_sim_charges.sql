-- uses: billable_lines
WITH cleaned AS (
    SELECT * REPLACE (
        trim(trim(imsi, '='), '"') AS imsi,
        nullif(regexp_extract(iccid, '[0-9]+'), '') AS iccid,
        trim(trim(rate_plan_name, '='), '"') AS rate_plan_name,
        trim(trim(pool_name, '='), '"') AS pool_name
    )
    FROM billable_lines
)
SELECT invoice_month AS month, imsi,
       arg_min(iccid, line_id) AS iccid, arg_min(rate_plan_name, line_id) AS tariff,
       arg_min(pool_name, line_id) AS pool_name, arg_min(home_zone, line_id) AS home_zone,
       arg_min(zone_name, line_id) AS zone_name, arg_min(bill_status, line_id) AS bill_status,
       coalesce(sum(total_monthly_charges), 0) AS rental,
       coalesce(sum(bill_total_traffic_charges), 0) AS data,
       coalesce(sum(bill_sms_mo_traffic_charges), 0) AS sms_mo,
       coalesce(sum(bill_sms_mt_traffic_charges), 0) AS sms_mt,
       sms_mo + sms_mt AS sms,
       coalesce(sum(total_device_charges), 0) AS total,
       coalesce(sum(bill_pkt_kb), 0) AS bill_pkt_kb,
       CAST(coalesce(sum(bill_sms_mo_msgs), 0) AS BIGINT) AS bill_sms_mo_msgs,
       CAST(coalesce(sum(bill_sms_mt_msgs), 0) AS BIGINT) AS bill_sms_mt_msgs
FROM cleaned
WHERE imsi IS NOT NULL
GROUP BY invoice_month, imsi
