-- uses: response_entries
SELECT response_id, position,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(entry ->> 'id' AS BIGINT) END AS id,
       entry ->> 'iccid' AS iccid, entry ->> 'imsi' AS imsi, entry ->> 'msisdn' AS msisdn,
       entry ->> 'status' AS status, entry ->> 'workflow_status' AS workflow_status
FROM response_entries
WHERE endpoint = 'sim_list'
