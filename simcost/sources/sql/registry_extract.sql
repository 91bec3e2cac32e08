WITH cut_states AS (
    SELECT * REPLACE (date_trunc('second', created_at) AS created_at) FROM product_states
), cut_links AS (
    SELECT * REPLACE (date_trunc('second', date_added) AS date_added, date_trunc('second', date_removed) AS date_removed)
    FROM product_entity_linker
), profiles AS (
    SELECT 'products' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM products
    UNION ALL BY NAME
    SELECT 'product_states' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM cut_states
    UNION ALL BY NAME
    SELECT 'product_entity_linker' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM cut_links
    UNION ALL BY NAME
    SELECT 'registry_names' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM registry_names
)
SELECT table_name, column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n)
