WITH s AS (
  SELECT snapshotId, currencyCode, lag(snapshotId) OVER (PARTITION BY currencyCode ORDER BY snapshotId) AS prevSnapshot
  FROM (SELECT DISTINCT snapshotId, currencyCode FROM snapshot_map)
),
m AS (SELECT DISTINCT * FROM snapshot_map)
SELECT s.snapshotId, s.currencyCode, s.prevSnapshot,
       (SELECT count(*) FROM m WHERE m.snapshotId = s.snapshotId AND m.currencyCode = s.currencyCode) AS keys,
       CASE WHEN s.prevSnapshot IS NULL THEN 0 ELSE (
         SELECT count(*) FROM m a WHERE a.snapshotId = s.snapshotId AND a.currencyCode = s.currencyCode
           AND NOT EXISTS (SELECT 1 FROM m b WHERE b.snapshotId = s.prevSnapshot AND b.currencyCode = a.currencyCode
                           AND b.meterId = a.meterId AND b.effectiveStartDate = a.effectiveStartDate) ) END AS added,
       CASE WHEN s.prevSnapshot IS NULL THEN 0 ELSE (
         SELECT count(*) FROM m b WHERE b.snapshotId = s.prevSnapshot AND b.currencyCode = s.currencyCode
           AND NOT EXISTS (SELECT 1 FROM m a WHERE a.snapshotId = s.snapshotId AND a.currencyCode = b.currencyCode
                           AND a.meterId = b.meterId AND a.effectiveStartDate = b.effectiveStartDate) ) END AS dropped
FROM s
