-- uses: itemised_charges
WITH costs AS (
    SELECT entity, currency, month, product_imei,
           coalesce(sum(rental), 0) AS rental, coalesce(sum(data), 0) AS data,
           coalesce(sum(sms), 0) AS sms, coalesce(sum(total), 0) AS total
    FROM itemised_charges
    WHERE product_imei IS NOT NULL
    GROUP BY ALL
)
SELECT entity, currency, month,
       row_number() OVER (PARTITION BY entity, currency, month ORDER BY total DESC, product_imei) AS place,
       product_imei, rental, data, sms, total
FROM costs
QUALIFY place <= 10
