SELECT * FROM aeris_lines
WHERE bill_status IS DISTINCT FROM 'PROV'
  AND coalesce(rate_plan_name, '') NOT IN ('90DAYSTRIAL_GLOBAL_10MB', '90DAYSTRIAL_GLOBAL')
