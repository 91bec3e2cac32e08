-- uses: billable_lines
SELECT invoice_month AS month, home_zone, zone_name, home_zone <> zone_name AS is_roaming,
       count(DISTINCT trim(trim(imsi, '='), '"')) AS sims,
       coalesce(sum(bill_pkt_kb), 0) AS kb, coalesce(sum(bill_total_traffic_charges), 0) AS data,
       CASE WHEN kb > 0 THEN 1024 * data / kb END AS cost_per_mb
FROM billable_lines
GROUP BY invoice_month, home_zone, zone_name
