WITH lines AS (
    SELECT trim(trim(imsi, '='), '"') AS sim, invoice_month, bill_status, total_device_charges,
           trim(trim(rate_plan_name, '='), '"') IN ('90DAYSTRIAL_GLOBAL_10MB', '90DAYSTRIAL_GLOBAL') AS is_trial
    FROM aeris_lines
    WHERE imsi IS NOT NULL AND rate_plan_name IS NOT NULL
), sims AS (
    SELECT c.sim, cohort_month, min(p.invoice_month) AS first_paid, sum(p.total_device_charges) AS paid
    FROM (SELECT sim, min(invoice_month) AS cohort_month FROM lines WHERE is_trial GROUP BY sim) c
    LEFT JOIN (SELECT * FROM lines WHERE NOT is_trial AND bill_status IS DISTINCT FROM 'PROV') p
        ON p.sim = c.sim AND p.invoice_month > cohort_month
    GROUP BY ALL
)
SELECT cohort_month, count(*) AS trial_sims, count(first_paid) AS converted_sims,
       avg(date_diff('month', cohort_month, first_paid)) AS mean_months, coalesce(sum(paid), 0) AS paid
FROM sims
GROUP BY cohort_month
