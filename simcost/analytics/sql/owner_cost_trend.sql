-- uses: months, itemised_charges
WITH totals AS (
    SELECT o.entity, o.currency, m.month, coalesce(sum(i.total), 0) AS total
    FROM (SELECT entity, currency, min(month) AS first_month FROM itemised_charges GROUP BY ALL) o
    JOIN months m ON m.month >= o.first_month
    LEFT JOIN itemised_charges i ON i.entity = o.entity AND i.currency = o.currency AND i.month = m.month
    GROUP BY ALL
)
SELECT *, total - lag(total) OVER history AS change,
       sum(total) OVER (PARTITION BY entity, currency, year(month) ORDER BY month) AS year_to_date,
       lag(total, 12) OVER history AS year_ago,
       total / nullif(sum(total) OVER (PARTITION BY currency, month), 0) AS share
FROM totals
WINDOW history AS (PARTITION BY entity, currency ORDER BY month)
