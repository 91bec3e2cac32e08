-- uses: wl_sim_list, sim_tariff_details
SELECT iccid, id, imsi, msisdn, status, workflow_status, tariff_name, mno_account,
       CASE WHEN mno_account = 'Vodafone Global' THEN imsi ELSE msisdn END AS ctn
FROM wl_sim_list JOIN sim_tariff_details USING (iccid)
