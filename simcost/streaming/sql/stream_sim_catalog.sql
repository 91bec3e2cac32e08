-- uses: wl_sim_list, sim_tariff_details
SELECT iccid, imsi, msisdn, status, tariff_name, mno_account,
       CASE WHEN mno_account = 'Vodafone Global' THEN imsi ELSE msisdn END AS ctn
FROM wl_sim_list l JOIN sim_tariff_details d USING (iccid)
QUALIFY row_number() OVER (
    PARTITION BY iccid ORDER BY l.response_id DESC, l.position DESC, d.response_id DESC, d.position DESC
) = 1
