SELECT min(armRegionName) AS region, count(DISTINCT meterId) AS meterCount, avg(retailPrice)::DOUBLE AS avgPrice
FROM cur WHERE currencyCode = 'USD' AND retailPrice > 0 AND armRegionName IS NOT NULL
GROUP BY lower(rtrim(armRegionName, ' '))
ORDER BY meterCount DESC, region ASC
