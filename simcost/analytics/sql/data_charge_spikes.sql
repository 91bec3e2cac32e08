-- uses: sim_monthly_charges
SELECT c.supplier, c.sim_key, c.month, c.data, count(*) AS history_months,
       list(h.data ORDER BY h.data)[(count(*) + 1) // 2] AS baseline, c.data - baseline AS excess
FROM sim_monthly_charges c
JOIN sim_monthly_charges h
  ON h.supplier = c.supplier AND h.sim_key = c.sim_key AND h.month < c.month AND h.month >= c.month - INTERVAL 6 MONTH
WHERE c.data >= 2
GROUP BY c.supplier, c.sim_key, c.month, c.data
HAVING count(*) >= 3 AND c.data > 5 * baseline
