-- uses: sim_catalog_refresh
WITH points AS (
    SELECT supplier, tariff, CAST(gprs_usage AS DOUBLE) AS x, CAST(sms_usage AS DOUBLE) AS z, CAST(nettotal AS DOUBLE) AS y
    FROM wl_lines
    JOIN (SELECT DISTINCT supplier, ctn, tariff_name AS tariff FROM sim_catalog_refresh) USING (supplier, ctn)
    WHERE tariff IS NOT NULL AND x + z + y IS NOT NULL
), moments AS (
    SELECT supplier, tariff, count(*) AS line_count, avg(x) AS mx, avg(z) AS mz, avg(y) AS my,
           var_pop(x) AS xx, var_pop(z) AS zz, nullif(var_pop(y), 0) AS yy,
           covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy,
           CASE WHEN xx * zz - xz * xz > 1e-12 * xx * zz THEN xx * zz - xz * xz END AS determinant,
           (xy * zz - zy * xz) / determinant AS per_mb, (zy * xx - xy * xz) / determinant AS per_sms
    FROM points
    GROUP BY supplier, tariff
    HAVING count(*) >= 30
)
SELECT supplier, tariff, line_count, my - per_mb * mx - per_sms * mz AS base_fee, per_mb, per_sms,
       (per_mb * xy + per_sms * zy) / yy AS r_squared
FROM moments
