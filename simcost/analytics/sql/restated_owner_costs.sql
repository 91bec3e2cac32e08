-- uses: restated_charges, cost_summary
SELECT supplier, month, entity, coalesce(a.total, 0) AS reported, coalesce(b.total, 0) AS restated,
       restated - reported AS difference
FROM (SELECT supplier, month, entity, sum(total) AS total FROM cost_summary GROUP BY ALL) a
FULL JOIN (SELECT supplier, month, entity, sum(total) AS total FROM restated_charges GROUP BY ALL) b
    USING (supplier, month, entity)
