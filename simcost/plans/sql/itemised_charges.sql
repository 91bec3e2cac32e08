-- uses: itemise_wl, itemise_intelligent, itemise_aeris, itemise_eseye, itemise_vodafone
SELECT month, supplier, currency, sim_key, iccid, tariff, product_imei, entity, product, state,
       rental, data, sms, total
FROM (
    SELECT *, 'GBP' AS currency, ctn AS sim_key FROM itemise_wl
    UNION ALL BY NAME
    SELECT *, 'USD' AS currency, ctn AS sim_key FROM itemise_intelligent
    UNION ALL BY NAME
    SELECT *, 'GBP' AS currency, imsi AS sim_key FROM itemise_aeris
    UNION ALL BY NAME
    SELECT *, 'USD' AS currency, iccid AS sim_key FROM itemise_eseye
    UNION ALL BY NAME
    SELECT *, 'GBP' AS currency, imsi AS sim_key FROM itemise_vodafone
)
