SELECT rtrim(min(serviceFamily), ' ') AS serviceFamily, rtrim(min(serviceName), ' ') AS serviceName, currencyCode,
       rtrim(min(armRegionName), ' ') AS armRegionName, count(DISTINCT meterId) AS meterCount,
       min(retailPrice) AS minPrice, max(retailPrice) AS maxPrice, avg(retailPrice)::DOUBLE AS avgPrice,
       max(lastSeenUtc) AS lastUpdated
FROM p WHERE retailPrice > 0
GROUP BY lower(rtrim(serviceFamily, ' ')), lower(rtrim(serviceName, ' ')), currencyCode, lower(rtrim(armRegionName, ' '))
