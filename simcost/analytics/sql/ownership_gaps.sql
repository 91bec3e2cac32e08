WITH spans AS (
    SELECT DISTINCT product_imei, date_added AS starts, coalesce(date_removed, TIMESTAMP 'infinity') AS ends
    FROM product_entity_linker
    WHERE ends > starts
), gaps AS (
    SELECT a.product_imei, a.ends AS gap_start, min(later.starts) AS gap_end
    FROM spans a JOIN spans later ON later.product_imei = a.product_imei AND later.starts > a.ends
    WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.product_imei = a.product_imei AND b.starts <= a.ends AND b.ends > a.ends)
    GROUP BY ALL
)
SELECT *, len([m FOR m IN generate_series(CAST(date_trunc('month', gap_start) AS TIMESTAMP), gap_end, INTERVAL 1 MONTH)
               IF m >= gap_start]) AS month_ends
FROM gaps
