SELECT 'Aeris' AS supplier, line_id, trim(trim(imsi, '='), '"') AS sim_key,
       trim(trim(rate_plan_name, '='), '"') AS tariff
FROM aeris_lines
UNION ALL
SELECT 'Eseye', line_id, trim(iccid, ''''), trim(package_id, '''') FROM eseye_lines
