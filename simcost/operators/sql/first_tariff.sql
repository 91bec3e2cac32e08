-- uses: consolidate_by_usage
SELECT month, imsi, tariff
FROM consolidate_by_usage
QUALIFY row_number() OVER (PARTITION BY month, imsi ORDER BY usage) = 1
