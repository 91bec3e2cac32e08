-- uses: new_invoices, response_entries
WITH cells AS (
    SELECT e.supplier, i.month AS invoice_month, e.invref, e.response_id, e.position,
           entry ->> 'ctn' AS ctn, entry ->> 'sms_usage' AS messages,
           [CASE WHEN regexp_full_match(cell, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN try_cast(cell AS DECIMAL(18, 6)) END
            FOR cell IN json_extract_string(entry, ['rental', 'gprs', 'gprs_usage', 'gprsroam', 'sms', 'smsroam', 'nettotal'])
           ] AS amounts
    FROM response_entries e JOIN new_invoices i USING (supplier, invref)
    WHERE endpoint = 'invoice_body'
)
SELECT supplier, invoice_month, invref, response_id, position, ctn,
       amounts[1] AS rental, amounts[2] AS gprs, amounts[3] AS gprs_usage, amounts[4] AS gprsroam, amounts[5] AS sms,
       CASE WHEN regexp_full_match(messages, '-?[0-9]{1,12}') THEN try_cast(messages AS BIGINT) END AS sms_usage,
       amounts[6] AS smsroam, amounts[7] AS nettotal
FROM cells
