-- uses: cost_summary
SELECT entity, supplier, product, state, tariff, count, rental, sms, data, total,
       strftime(month, '%m-%Y') AS month, if(supplier IN ('Intelligent', 'Eseye'), 'USD', 'GBP') AS currency
FROM cost_summary
