-- uses: billed_lines
WITH running AS (
    SELECT supplier, line_id, month, billed, sum(billed) OVER (PARTITION BY supplier ORDER BY line_id) AS running_total
    FROM billed_lines
    WHERE billed > 0
)
SELECT *, CAST(floor(running_total + 25) AS BIGINT) // 50 - CAST(floor(running_total - billed + 25) AS BIGINT) // 50 AS hits
FROM running
WHERE hits > 0
