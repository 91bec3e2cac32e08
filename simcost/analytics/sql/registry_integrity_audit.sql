WITH foreign_keys(table_name, column_name, target) AS (
    VALUES ('product_states', 'product_imei', 'device'), ('product_entity_linker', 'product_imei', 'device'),
           ('part_product_linker', 'product_imei', 'device'), ('part_product_linker', 'part_id', 'part'),
           ('products', 'product_type_id', 'product_type'), ('product_states', 'current_state_type', 'state_type'),
           ('product_entity_linker', 'entity_id', 'entity'), ('part_records', 'part_type_id', 'part_type')
), cells(table_name, column_name, value) AS (
    SELECT 'product_states', 'product_imei', product_imei FROM product_states
    UNION ALL SELECT 'product_entity_linker', 'product_imei', product_imei FROM product_entity_linker
    UNION ALL SELECT 'part_product_linker', 'product_imei', product_imei FROM part_product_linker
    UNION ALL SELECT 'part_product_linker', 'part_id', CAST(part_id AS VARCHAR) FROM part_product_linker
    UNION ALL SELECT 'products', 'product_type_id', CAST(product_type_id AS VARCHAR) FROM products
    UNION ALL SELECT 'product_states', 'current_state_type', CAST(current_state_type AS VARCHAR) FROM product_states
    UNION ALL SELECT 'product_entity_linker', 'entity_id', CAST(entity_id AS VARCHAR) FROM product_entity_linker
    UNION ALL SELECT 'part_records', 'part_type_id', CAST(part_type_id AS VARCHAR) FROM part_records
), targets(target, known) AS (
    SELECT 'device', product_imei FROM products
    UNION ALL SELECT 'part', CAST(part_id AS VARCHAR) FROM part_records
    UNION ALL SELECT ref_table, CAST(ref_id AS VARCHAR) FROM registry_names
)
SELECT k.table_name, k.column_name, count(c.table_name) AS row_count,
       count(c.table_name) - count(value) AS null_rows,
       count(value) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NULL) AS orphan_values
FROM foreign_keys k
LEFT JOIN cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
LEFT JOIN targets t ON t.target = k.target AND t.known = c.value
GROUP BY k.table_name, k.column_name
