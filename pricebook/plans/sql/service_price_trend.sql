SELECT effectiveStartDate AS date, avg(retailPrice)::DOUBLE AS price, rtrim(min(serviceName), ' ') AS productName,
       count(DISTINCT meterId) AS meterCount
FROM p WHERE currencyCode = 'USD' AND retailPrice > 0
  AND lower(rtrim(serviceName, ' ')) = lower(rtrim('Elastic Compute Nodes', ' '))
GROUP BY effectiveStartDate ORDER BY date DESC
