-- uses: response_entries
SELECT supplier, response_id, position, replace(entry ->> 'invref', '/', '-') AS invref,
       CASE WHEN regexp_full_match(entry ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(entry ->> 'date' AS DATE) END AS invoice_date,
       CAST(date_trunc('month', invoice_date) - INTERVAL 1 MONTH AS DATE) AS month
FROM response_entries
WHERE endpoint = 'invoice_list'
