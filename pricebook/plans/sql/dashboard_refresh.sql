, s AS (
  SELECT DISTINCT ON (cur, meterId, d) * FROM v
  ORDER BY cur, meterId, d, snapshotId DESC, pageIndex DESC, batchIndex DESC, itemIndex
),
merged AS (
  SELECT meterId, effectiveStartDate AS d, currencyCode AS cur, retailPrice, serviceName, armRegionName, skuName FROM stored
  ANTI JOIN s ON s.meterId = stored.meterId AND s.d = stored.effectiveStartDate AND s.cur = stored.currencyCode
  UNION ALL SELECT meterId, d, cur, retailPrice, serviceName, armRegionName, skuName FROM s
),
newest AS (SELECT DISTINCT ON (meterId, cur) * FROM merged ORDER BY meterId, cur, d DESC),
named AS (
  SELECT cur, meterId, retailPrice, 'service' AS panel, serviceName AS name FROM newest
  UNION ALL SELECT cur, meterId, retailPrice, 'region', armRegionName FROM newest
  UNION ALL SELECT cur, meterId, retailPrice, 'sku', skuName FROM newest
)
SELECT cur AS currencyCode, panel, rtrim(min(name), ' ') AS name, count(DISTINCT meterId) AS meters,
       avg(retailPrice::DOUBLE) AS avgPrice, min(retailPrice)::DOUBLE AS minPrice, max(retailPrice)::DOUBLE AS maxPrice
FROM named WHERE retailPrice > 0 AND name IS NOT NULL GROUP BY cur, panel, lower(rtrim(name, ' '))
