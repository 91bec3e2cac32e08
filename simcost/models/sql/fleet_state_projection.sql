-- uses: device_snapshot
WITH RECURSIVE fleet AS (
    SELECT month, product_imei, coalesce(state, '<none>') AS state FROM device_snapshot
), moves AS (
    SELECT a.state AS source, b.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM fleet a JOIN fleet b ON b.product_imei = a.product_imei AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY a.state, b.state
), chances AS MATERIALIZED (
    SELECT * FROM moves
    UNION ALL
    SELECT DISTINCT state, state, if(state IN (SELECT source FROM moves), 0, 1) FROM fleet
), projection(step, state, devices) AS (
    SELECT 0, state, CAST(count(*) FILTER (month = DATE '2015-12-01') AS DOUBLE) FROM fleet GROUP BY state
    UNION ALL
    SELECT step + 1, target, sum(devices * chance)
    FROM projection JOIN chances ON source = state
    WHERE step < 24
    GROUP BY step, target
)
SELECT * FROM projection
