SELECT line_id, iccid AS delivered, nullif(regexp_extract(iccid, '[0-9]+'), '') AS iccid FROM aeris_lines
