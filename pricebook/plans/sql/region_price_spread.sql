SELECT currencyCode, min(sku) AS sku, count(*) AS regions, arg_min(region, (avgPrice, region)) AS cheapestRegion,
       min(avgPrice) AS cheapestPrice, arg_max(region, (avgPrice, region)) AS dearestRegion, max(avgPrice) AS dearestPrice,
       max(avgPrice) / min(avgPrice) AS spreadRatio
FROM (
  SELECT currencyCode, lower(rtrim(skuName, ' ')) AS sk, rtrim(min(skuName), ' ') AS sku,
         rtrim(min(armRegionName), ' ') AS region, avg(retailPrice)::DOUBLE AS avgPrice
  FROM cur WHERE retailPrice > 0 AND armRegionName IS NOT NULL AND skuName IS NOT NULL
  GROUP BY currencyCode, lower(rtrim(skuName, ' ')), lower(rtrim(armRegionName, ' '))
) g GROUP BY currencyCode, sk
