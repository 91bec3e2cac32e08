-- uses: active_owner_links
-- The rule taken literally: each owner in turn is removed while several rows remain.
WITH first_pass AS (
    SELECT * FROM active_owner_links
    QUALIFY count(*) OVER (PARTITION BY month, product_imei) = 1 OR entity IS DISTINCT FROM 'Unknown Entity'
), second_pass AS (
    SELECT * FROM first_pass
    QUALIFY count(*) OVER (PARTITION BY month, product_imei) = 1 OR entity IS DISTINCT FROM 'Recycler'
), third_pass AS (
    SELECT * FROM second_pass
    QUALIFY count(*) OVER (PARTITION BY month, product_imei) = 1 OR entity IS DISTINCT FROM 'Engineering'
), fourth_pass AS (
    SELECT * FROM third_pass
    QUALIFY count(*) OVER (PARTITION BY month, product_imei) = 1 OR entity IS DISTINCT FROM 'Factory'
)
SELECT month, product_imei, entity, sim
FROM fourth_pass
QUALIFY row_number() OVER (
    PARTITION BY month, product_imei ORDER BY date_added DESC, entity_id NULLS LAST, sim NULLS LAST
) = 1
