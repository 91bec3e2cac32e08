-- uses: classify_sim_supplier
SELECT part_id, product_imei, sim
FROM part_product_linker JOIN classify_sim_supplier USING (part_id)
