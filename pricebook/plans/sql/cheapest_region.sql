SELECT min(armRegionName) AS region, avg(retailPrice)::DOUBLE AS avgPrice, count(DISTINCT meterId) AS meterCount
FROM cur WHERE currencyCode = 'USD' AND retailPrice > 0 AND armRegionName IS NOT NULL
  AND lower(rtrim(skuName, ' ')) = lower('K4 v3')
GROUP BY lower(rtrim(armRegionName, ' '))
ORDER BY avgPrice ASC, region ASC LIMIT 1
