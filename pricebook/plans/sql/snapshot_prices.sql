SELECT p.*, '202606' AS snapshotId FROM p
WHERE EXISTS (SELECT 1 FROM snapshot_map m WHERE m.snapshotId = '202606' AND m.meterId = p.meterId
              AND m.effectiveStartDate = p.effectiveStartDate AND m.currencyCode = p.currencyCode)
