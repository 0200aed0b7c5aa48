SELECT a.snapshotId, a.cur AS currencyCode, a.itemsReceived, a.itemsQuarantined,
       coalesce(b.processed, 0) AS itemsProcessed, a.validItems - coalesce(b.processed, 0) AS duplicatesDropped,
       coalesce(k.keys, 0) AS distinctKeys
FROM (SELECT snapshotId, cur, count(*) AS itemsReceived,
             count(*) FILTER (WHERE meterId IS NULL OR d IS NULL) AS itemsQuarantined,
             count(*) FILTER (WHERE meterId IS NOT NULL AND d IS NOT NULL) AS validItems
      FROM t GROUP BY ALL) a
LEFT JOIN (SELECT snapshotId, cur, count(*) AS processed
           FROM (SELECT DISTINCT snapshotId, cur, pageIndex, batchIndex, meterId, d FROM v) GROUP BY ALL) b
  ON a.snapshotId = b.snapshotId AND a.cur = b.cur
LEFT JOIN (SELECT snapshotId, cur, count(DISTINCT (meterId, d)) AS keys FROM v GROUP BY ALL) k
  ON a.snapshotId = k.snapshotId AND a.cur = k.cur
