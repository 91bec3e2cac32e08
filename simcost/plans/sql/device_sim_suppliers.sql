-- uses: device_sim_parts
SELECT product_imei, sim FROM device_sim_parts
