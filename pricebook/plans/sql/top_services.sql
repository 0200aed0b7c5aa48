SELECT rtrim(min(serviceName), ' ') AS name, count(DISTINCT meterId) AS meterCount, avg(retailPrice)::DOUBLE AS avgPrice,
       min(retailPrice)::DOUBLE AS minPrice, max(retailPrice)::DOUBLE AS maxPrice
FROM cur WHERE currencyCode = 'USD' AND retailPrice > 0 AND serviceName IS NOT NULL
GROUP BY lower(rtrim(serviceName, ' '))
ORDER BY meterCount DESC, name ASC LIMIT 15
