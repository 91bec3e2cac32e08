-- uses: sim_monthly_charges
WITH steps AS (
    SELECT supplier, month, lag(month) OVER (PARTITION BY supplier ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT supplier, month FROM sim_monthly_charges)
    QUALIFY previous_month IS NOT NULL
), earlier AS (
    SELECT s.*, c.sim_key, c.total AS was
    FROM steps s JOIN sim_monthly_charges c ON c.supplier = s.supplier AND c.month = s.previous_month
), later AS (
    SELECT s.*, c.sim_key, c.total AS became FROM steps s JOIN sim_monthly_charges c USING (supplier, month)
)
SELECT supplier, month, previous_month, sum(was) AS opening,
       count(*) FILTER (was IS NULL) AS new_sims, coalesce(sum(became) FILTER (was IS NULL), 0) AS new_cost,
       count(*) FILTER (became IS NULL) AS ended_sims, coalesce(sum(was) FILTER (became IS NULL), 0) AS ended_cost,
       count(became - was) AS continuing_sims,
       coalesce(sum(became - was) FILTER (became > was), 0) AS increases,
       coalesce(sum(was - became) FILTER (became < was), 0) AS decreases,
       sum(became) AS closing
FROM earlier FULL JOIN later USING (supplier, month, previous_month, sim_key)
GROUP BY ALL
