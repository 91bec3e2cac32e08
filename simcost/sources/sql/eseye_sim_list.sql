-- uses: response_entries
SELECT response_id, position, entry ->> 'iccid' AS iccid, entry ->> 'imsi' AS imsi,
       entry ->> 'msisdn' AS msisdn, entry ->> 'status' AS status, entry ->> 'package_id' AS package_id
FROM response_entries
WHERE endpoint = 'sim_page'
