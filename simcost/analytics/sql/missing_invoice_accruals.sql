-- uses: billed_lines, device_snapshot, itemised_charges
-- swaps: months for months_to_closing
WITH billed AS (SELECT DISTINCT supplier, month FROM billed_lines JOIN months USING (month)),
missing AS (
    SELECT b.supplier, m.month, max(b.month) AS basis_month
    FROM months m JOIN billed b ON b.month <= m.month
    GROUP BY ALL HAVING max(b.month) < m.month
), costs AS (
    SELECT s.sim AS supplier, s.month, s.product, coalesce(sum(i.total), 0) AS cost
    FROM device_snapshot s
    LEFT JOIN itemised_charges i
        ON i.supplier = s.sim AND i.month = s.month AND i.product_imei = s.product_imei
    GROUP BY s.sim, s.month, s.product, s.product_imei
)
SELECT m.supplier, m.month, s.entity,
       if(m.supplier IN ('Intelligent', 'Eseye'), 'USD', 'GBP') AS currency, m.basis_month,
       count(*) AS devices, sum(coalesce(p.rate, a.rate, 0)) AS accrued
FROM missing m
JOIN device_snapshot s ON s.sim = m.supplier AND s.month = m.month
LEFT JOIN (SELECT supplier, month, product, avg(cost) AS rate FROM costs GROUP BY ALL) p
    ON p.supplier = m.supplier AND p.month = m.basis_month AND p.product IS NOT DISTINCT FROM s.product
LEFT JOIN (SELECT supplier, month, avg(cost) AS rate FROM costs GROUP BY ALL) a
    ON a.supplier = m.supplier AND a.month = m.basis_month
GROUP BY ALL
