-- uses: months, exclude_entities, itemised_charges
WITH pieces AS (
    SELECT m.month, product_imei, entity_id, greatest(date_added, m.month) AS starts,
           least(date_removed, m.month_end) AS ends
    FROM exclude_entities JOIN months m ON date_added < m.month_end
    WHERE entity_id IS NOT NULL AND ends > starts
), uncounted AS (
    SELECT *, greatest(starts, max(ends) OVER (
        PARTITION BY month, product_imei, entity_id ORDER BY starts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS counts_from
    FROM pieces
), held AS (
    SELECT month, product_imei, entity_id, sum(greatest(epoch_us(ends) - epoch_us(counts_from), 0)) AS micros
    FROM uncounted
    GROUP BY ALL
), shares AS (
    SELECT *, micros / sum(micros) OVER (PARTITION BY month, product_imei) AS share FROM held
)
SELECT month, currency, entity_id, sum(CAST(coalesce(total, 0) AS DOUBLE) * coalesce(share, 1)) AS cost
FROM itemised_charges LEFT JOIN shares USING (month, product_imei)
GROUP BY ALL
