-- uses: sim_tariff_catalog, filter_network_sims
SELECT 'WL' AS supplier, * FROM sim_tariff_catalog
UNION ALL
SELECT 'Intelligent', * FROM filter_network_sims
