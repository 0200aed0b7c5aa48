SELECT effectiveStartDate AS date, coalesce(retailPrice::DOUBLE, 0.0) AS price, productName
FROM p WHERE meterId = '5b2d9c61-8e04-4f7a-b3c2-e19d0a6f4c28' AND currencyCode = 'USD'
ORDER BY date DESC
