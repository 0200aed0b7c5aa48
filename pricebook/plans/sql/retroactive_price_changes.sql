, line AS (
  SELECT DISTINCT ON (meterId, d, cur, type, reservationTerm, coalesce(tierMinimumUnits, 0), snapshotId)
         meterId, d, cur, type, reservationTerm, coalesce(tierMinimumUnits, 0)::DECIMAL(38,10) AS tier, snapshotId, retailPrice
  FROM v JOIN (SELECT 1 FROM stored LIMIT 1) ON true
  ORDER BY meterId, d, cur, type, reservationTerm, coalesce(tierMinimumUnits, 0), snapshotId, pageIndex DESC, batchIndex DESC, itemIndex
)
SELECT n.meterId, n.d AS effectiveStartDate, n.cur AS currencyCode, n.type, n.reservationTerm, n.tier AS tierMinimumUnits, n.snapshotId,
       o.snapshotId AS previousSnapshot, o.retailPrice AS oldPrice, n.retailPrice AS newPrice
FROM line n JOIN line o ON n.meterId = o.meterId AND n.d = o.d AND n.cur = o.cur AND n.tier = o.tier AND o.snapshotId < n.snapshotId
  AND n.type IS NOT DISTINCT FROM o.type AND n.reservationTerm IS NOT DISTINCT FROM o.reservationTerm
WHERE o.retailPrice IS DISTINCT FROM n.retailPrice AND strftime(n.d, '%Y%m') < n.snapshotId
  AND NOT EXISTS (SELECT 1 FROM line m WHERE m.meterId = n.meterId AND m.d = n.d AND m.cur = n.cur AND m.tier = n.tier
                  AND m.type IS NOT DISTINCT FROM n.type AND m.reservationTerm IS NOT DISTINCT FROM n.reservationTerm
                  AND m.snapshotId > o.snapshotId AND m.snapshotId < n.snapshotId)
