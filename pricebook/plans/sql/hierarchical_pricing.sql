, g AS (
  SELECT coalesce(min(min(serviceFamily)) OVER (PARTITION BY lower(rtrim(serviceFamily, ' '))), 'Other') AS category, coalesce(min(skuName), 'Unknown') AS skuFamily,
         count(DISTINCT meterId) AS meterCount, avg(retailPrice)::DOUBLE AS avgPrice,
         min(retailPrice)::DOUBLE AS minPrice, max(retailPrice)::DOUBLE AS maxPrice
  FROM cur WHERE currencyCode = 'USD' AND retailPrice > 0
  GROUP BY lower(rtrim(serviceFamily, ' ')), lower(rtrim(skuName, ' '))
)
SELECT category AS name,
       list_sort(list({'name': skuFamily, 'meterCount': meterCount, 'avgPrice': avgPrice,
                       'minPrice': minPrice, 'maxPrice': maxPrice})) AS skuFamilies,
       CAST(sum(meterCount) AS BIGINT) AS totalMeters, avg(avgPrice) AS avgPrice
FROM g GROUP BY category ORDER BY name
