-- uses: wl_sim_list, eseye_sim_list, aeris_sim_charges
WITH RECURSIVE ties(a, b) AS (
    SELECT 'device ' || product_imei, 'imsi ' || imsi FROM products
    UNION SELECT 'device ' || product_imei, 'iccid ' || iccid FROM products
    UNION SELECT 'imsi ' || imsi, 'iccid ' || iccid FROM wl_sim_list
    UNION SELECT 'imsi ' || imsi, 'iccid ' || iccid FROM eseye_sim_list
    UNION SELECT 'imsi ' || imsi, 'iccid ' || iccid FROM aeris_sim_charges
), edges AS MATERIALIZED (
    SELECT unnest([a, b]) AS here, unnest([b, a]) AS there
    FROM ties
    WHERE NOT regexp_full_match(a, '(imsi|iccid) 0*') AND NOT regexp_full_match(b, '(imsi|iccid) 0*')
), reached(product_imei, node) AS (
    SELECT product_imei, 'device ' || product_imei FROM products
    UNION
    SELECT product_imei, there FROM reached JOIN edges ON here = node
)
SELECT product_imei, min(node[8:]) AS cluster_id, count(*) AS cluster_devices
FROM reached
WHERE node LIKE 'device %'
GROUP BY product_imei
