-- uses: itemised_charges
SELECT currency, year(month) AS year, supplier, entity, product, count(DISTINCT product_imei) AS devices,
       coalesce(sum(rental), 0) AS rental, coalesce(sum(data), 0) AS data,
       coalesce(sum(sms), 0) AS sms, coalesce(sum(total), 0) AS total
FROM itemised_charges
GROUP BY currency, year(month), CUBE (supplier, entity, product)
