SELECT snapshotId, cur AS currencyCode, pageIndex, batchIndex, meterId, d AS effectiveStartDate,
       min(itemIndex) AS itemIndex, arg_min_null(retailPrice, itemIndex) AS retailPrice, count(*) - 1 AS duplicates
FROM v GROUP BY snapshotId, cur, pageIndex, batchIndex, meterId, d
