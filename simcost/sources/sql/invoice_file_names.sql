SELECT file_path, line_count, if(month IS NULL, NULL, name.supplier) AS supplier, month
FROM (
    SELECT file_path, count(*) AS line_count,
           regexp_extract(
               file_path, '(?:^|/)([0-9]{4})([0-9]{2})_invoice_(WL|Intelligent|Aeris|Eseye|Vodafone)\.csv$',
               ['y', 'm', 'supplier']
           ) AS name,
           try_cast(nullif(name['y'], '0000') || '-' || name['m'] || '-01' AS DATE) AS month
    FROM invoice_inbox
    GROUP BY file_path
)
