SELECT meterId, effectiveStartDate, currencyCode, snapshotId FROM snapshot_map
UNION
SELECT meterId, d, cur, snapshotId FROM v
