SELECT m.*, 'no_price' AS reason FROM snapshot_map m
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.meterId = m.meterId AND p.effectiveStartDate = m.effectiveStartDate
                  AND p.currencyCode = m.currencyCode)
UNION ALL
SELECT m.*, 'no_run' AS reason FROM snapshot_map m
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.snapshotId = m.snapshotId AND r.currencyCode = m.currencyCode)
