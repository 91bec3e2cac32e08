SELECT CAST(first_day AS DATE) AS month, first_day + INTERVAL 1 MONTH AS month_end
FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2015-12-01', INTERVAL 1 MONTH) t(first_day)
