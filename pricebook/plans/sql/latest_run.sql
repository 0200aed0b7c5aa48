SELECT * FROM runs ORDER BY startedUtc DESC, snapshotId, currencyCode LIMIT 1
