WITH spans AS (
    SELECT DISTINCT product_imei, entity_id, date_added AS starts, least(date_removed, TIMESTAMP '2016-01-15') AS ends
    FROM product_entity_linker
    WHERE ends > starts
), opening AS (
    SELECT DISTINCT product_imei, entity_id, starts FROM spans a
    WHERE NOT EXISTS (
        SELECT 1 FROM spans b
        WHERE b.product_imei = a.product_imei AND b.entity_id = a.entity_id AND b.starts < a.starts AND b.ends >= a.starts
    )
), closing AS (
    SELECT DISTINCT product_imei, entity_id, ends FROM spans a
    WHERE NOT EXISTS (
        SELECT 1 FROM spans b
        WHERE b.product_imei = a.product_imei AND b.entity_id = a.entity_id AND b.starts <= a.ends AND b.ends > a.ends
    )
), holdings AS (
    SELECT product_imei, entity_id, starts, min(ends) AS ends
    FROM opening JOIN closing USING (product_imei, entity_id)
    WHERE ends > starts
    GROUP BY ALL
)
SELECT product_imei, a.entity_id AS entity_id_a, b.entity_id AS entity_id_b,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM holdings a JOIN holdings b USING (product_imei)
WHERE a.entity_id < b.entity_id AND overlap_start < overlap_end
