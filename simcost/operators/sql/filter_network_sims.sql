-- uses: sim_tariff_catalog
SELECT * FROM sim_tariff_catalog WHERE mno_account = 'intelligent'
