, latest AS (SELECT cur, meterId, d, max(snapshotId) AS snapshotId FROM v GROUP BY ALL),
tiers AS (
  SELECT v.cur AS currencyCode, v.meterId, v.d AS effectiveStartDate, v.snapshotId, v.tierMinimumUnits, v.unitPrice,
         v.retailPrice,
         row_number() OVER (PARTITION BY v.cur, v.meterId, v.d, v.tierMinimumUnits
                            ORDER BY v.pageIndex DESC, v.batchIndex DESC, v.itemIndex ASC) AS rn
  FROM v JOIN latest l ON v.cur = l.cur AND v.meterId = l.meterId AND v.d = l.d AND v.snapshotId = l.snapshotId
)
SELECT currencyCode, meterId, effectiveStartDate, snapshotId, tierMinimumUnits, unitPrice, retailPrice, tiers
FROM (SELECT *, count(*) OVER (PARTITION BY currencyCode, meterId, effectiveStartDate) AS tiers FROM tiers WHERE rn = 1)
WHERE tiers >= 2
