SELECT product_imei, entity_id, date_trunc('second', date_added) AS date_added,
       date_trunc('second', date_removed) AS date_removed
FROM product_entity_linker
