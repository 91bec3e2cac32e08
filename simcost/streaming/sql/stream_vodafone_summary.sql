-- uses: itemise_vodafone
SELECT entity, supplier, product, state, tariff, count(total) AS count,
       coalesce(sum(rental), 0) AS rental, coalesce(sum(sms), 0) AS sms,
       coalesce(sum(data), 0) AS data, coalesce(sum(total), 0) AS total,
       strftime(month, '%m-%Y') AS month, 'GBP' AS currency
FROM itemise_vodafone
GROUP BY ALL
