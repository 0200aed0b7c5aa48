SELECT snapshotId, currencyCode, meterId, effectiveStartDate, pageIndex, itemIndex, retailPrice, unitPrice, tierMinimumUnits
FROM (
  SELECT snapshotId, cur AS currencyCode, meterId, d AS effectiveStartDate, pageIndex, itemIndex, retailPrice, unitPrice,
         tierMinimumUnits,
         row_number() OVER (PARTITION BY snapshotId, cur, meterId, d ORDER BY pageIndex DESC, batchIndex DESC, itemIndex ASC) AS rn
  FROM v
) x WHERE rn = 1
