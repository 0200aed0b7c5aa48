SELECT 'prices' AS tableName, 'null_key' AS rule,
       (SELECT count(*) FROM prices WHERE meterId IS NULL OR effectiveStartDate IS NULL OR currencyCode IS NULL) AS violations
UNION ALL SELECT 'prices', 'too_long', (SELECT count(*) FROM prices WHERE
    length(meterId) > 100 OR length(currencyCode) > 10 OR length(unitOfMeasure) > 100 OR length(armRegionName) > 200
    OR length(location) > 200 OR length(productId) > 100 OR length(productName) > 500 OR length(skuId) > 200
    OR length(skuName) > 200 OR length(serviceId) > 100 OR length(serviceName) > 200 OR length(serviceFamily) > 200
    OR length(meterName) > 300 OR length(armSkuName) > 200 OR length(reservationTerm) > 50 OR length(type) > 50
    OR length(availabilityId) > 100)
UNION ALL SELECT 'prices', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM prices GROUP BY meterId, effectiveStartDate, currencyCode HAVING count(*) > 1))
UNION ALL SELECT 'runs', 'null_key', (SELECT count(*) FROM runs WHERE snapshotId IS NULL OR currencyCode IS NULL)
UNION ALL SELECT 'runs', 'too_long', (SELECT count(*) FROM runs WHERE length(snapshotId) > 8 OR length(currencyCode) > 10 OR length(status) > 20)
UNION ALL SELECT 'runs', 'bad_status',
       (SELECT count(*) FROM runs WHERE coalesce(upper(rtrim(status, ' ')) NOT IN ('RUNNING', 'SUCCEEDED', 'FAILED'), true))
UNION ALL SELECT 'runs', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM runs GROUP BY snapshotId, currencyCode HAVING count(*) > 1))
UNION ALL SELECT 'snapshot_map', 'null_key',
       (SELECT count(*) FROM snapshot_map WHERE meterId IS NULL OR effectiveStartDate IS NULL OR currencyCode IS NULL OR snapshotId IS NULL)
UNION ALL SELECT 'snapshot_map', 'too_long',
       (SELECT count(*) FROM snapshot_map WHERE length(meterId) > 100 OR length(currencyCode) > 10 OR length(snapshotId) > 8)
UNION ALL SELECT 'snapshot_map', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM snapshot_map GROUP BY meterId, effectiveStartDate, currencyCode, snapshotId HAVING count(*) > 1))
