-- uses: itemised_charges
SELECT month, supplier, entity, product, state, tariff, count(total) AS count,
       coalesce(sum(rental), 0) AS rental, coalesce(sum(data), 0) AS data,
       coalesce(sum(sms), 0) AS sms, coalesce(sum(total), 0) AS total
FROM itemised_charges
WHERE tariff IS NOT NULL
GROUP BY ALL
