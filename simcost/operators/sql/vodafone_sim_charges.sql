-- uses: consolidate_by_usage, first_tariff
SELECT month, imsi, t.tariff,
       sum(amount) FILTER (usage IN ('Recurring Charge', 'Non Recurring Charge')) AS rental,
       sum(amount) FILTER (usage = 'Packet Data Usage') AS data,
       sum(amount) FILTER (usage = 'SMS MO') AS sms,
       coalesce(rental, 0) + coalesce(data, 0) + coalesce(sms, 0) AS total
FROM consolidate_by_usage JOIN first_tariff t USING (month, imsi)
GROUP BY month, imsi, t.tariff
