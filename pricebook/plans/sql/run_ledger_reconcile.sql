SELECT r.snapshotId, r.currencyCode, r.startedUtc, r.status, r.itemCount, coalesce(m.n, 0) AS mapRows,
       r.itemCount - coalesce(m.n, 0) AS difference
FROM runs r LEFT JOIN (SELECT snapshotId, currencyCode, count(*) AS n FROM snapshot_map GROUP BY ALL) m
  ON r.snapshotId = m.snapshotId AND r.currencyCode = m.currencyCode
