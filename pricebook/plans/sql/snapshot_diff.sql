SELECT meterId, effectiveStartDate, currencyCode,
       CASE WHEN max(snapshotId = '202606'::VARCHAR) THEN 'added' ELSE 'removed' END AS change
FROM snapshot_map WHERE snapshotId IN ('202605', '202606')
GROUP BY meterId, effectiveStartDate, currencyCode
HAVING max(snapshotId = '202605') <> max(snapshotId = '202606')
