-- uses: device_snapshot
SELECT * FROM (
    SELECT *, sim AS supplier, imsi AS match_key FROM device_snapshot WHERE sim IN ('WL', 'Aeris')
    UNION ALL
    SELECT *, sim, iccid FROM device_snapshot WHERE sim IN ('Intelligent', 'Eseye')
    UNION ALL
    SELECT *, 'Vodafone', imsi FROM device_snapshot
)
WHERE match_key IS NOT NULL
