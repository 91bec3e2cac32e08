-- uses: response_entries
WITH cards AS (
    SELECT *, json_exists(entry, '$.active_connection.customer_tariff.name')
              AND json_exists(entry, '$.mno_account.mno.name') AS connected
    FROM response_entries
    WHERE endpoint = 'sim_details'
)
SELECT response_id, position, entry ->> 'iccid' AS iccid,
       if(connected, entry ->> '$.active_connection.customer_tariff.name', 'INACTIVE') AS tariff_name,
       if(connected, entry ->> '$.mno_account.mno.name', 'N/A') AS mno_account
FROM cards
