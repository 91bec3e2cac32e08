-- uses: sim_catalog_refresh
SELECT supplier, ctn, l.invoice_month AS month, l.line_id, l.rental, l.gprs + l.gprsroam AS data,
       l.sms + l.smsroam AS sms, l.nettotal AS total, l.gprs_usage AS data_usage, l.sms_usage,
       c.imsi, c.iccid, c.tariff_name AS tariff, c.status, c.mno_account
FROM wl_lines l LEFT JOIN sim_catalog_refresh c USING (supplier, ctn)
