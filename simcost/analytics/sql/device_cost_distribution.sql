-- uses: itemised_charges
WITH costs AS (
    SELECT currency, month, product, state, product_imei, coalesce(sum(total), 0) AS cost
    FROM itemised_charges
    WHERE product_imei IS NOT NULL
    GROUP BY ALL
)
SELECT currency, month, product, state, count(*) AS devices, avg(cost) AS mean_cost,
       list(cost ORDER BY cost)[(count(*) + 1) // 2] AS median_cost,
       list(cost ORDER BY cost)[(95 * count(*) + 99) // 100] AS p95_cost,
       max(cost) AS max_cost
FROM costs
GROUP BY currency, month, product, state
