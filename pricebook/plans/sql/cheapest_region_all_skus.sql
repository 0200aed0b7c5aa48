SELECT currencyCode, sku, region, avgPrice, meterCount FROM (
  SELECT * REPLACE (min(sku) OVER (PARTITION BY currencyCode, skuKey) AS sku),
         row_number() OVER (PARTITION BY currencyCode, skuKey ORDER BY avgPrice ASC, region ASC) AS rn FROM (
    SELECT currencyCode, lower(rtrim(skuName, ' ')) AS skuKey, rtrim(min(skuName), ' ') AS sku,
           rtrim(min(armRegionName), ' ') AS region, avg(retailPrice)::DOUBLE AS avgPrice,
           count(DISTINCT meterId) AS meterCount
    FROM cur WHERE retailPrice > 0 AND armRegionName IS NOT NULL AND skuName IS NOT NULL
    GROUP BY currencyCode, lower(rtrim(skuName, ' ')), lower(rtrim(armRegionName, ' '))
  ) g
) r WHERE rn = 1
