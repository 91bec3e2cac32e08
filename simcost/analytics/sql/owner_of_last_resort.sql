-- uses: active_owner_links
SELECT month, product_imei, entity, sim
FROM active_owner_links
QUALIFY row_number() OVER (
    PARTITION BY month, product_imei
    ORDER BY list_position(['Factory', 'Engineering', 'Recycler', 'Unknown Entity'], entity) NULLS FIRST,
             date_added DESC, entity_id NULLS LAST, sim NULLS LAST
) = 1
