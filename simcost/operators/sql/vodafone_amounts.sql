SELECT *,
       CASE WHEN regexp_full_match(net_charge, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
            THEN try_cast(net_charge AS DECIMAL(18, 6)) END AS amount
FROM vodafone_lines
