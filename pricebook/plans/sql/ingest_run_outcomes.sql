, expired AS (
  SELECT snapshotId, currencyCode, startedUtc,
         CASE WHEN hung THEN TIMESTAMP '2027-01-10 12:00:00' ELSE finishedUtc END AS finishedUtc,
         CASE WHEN hung THEN 'FAILED' ELSE status END AS status, itemCount
  FROM (SELECT *, upper(rtrim(status, ' ')) = 'RUNNING'
                  AND date_diff('hour', date_trunc('hour', startedUtc), TIMESTAMP '2027-01-10 12:00:00') > 2 AS hung FROM runs)
),
counts AS (
  SELECT snapshotId, cur, count(*) AS processed
  FROM (SELECT DISTINCT snapshotId, cur, pageIndex, batchIndex, meterId, d FROM vi) GROUP BY ALL
)
SELECT * FROM expired e
WHERE NOT EXISTS (SELECT 1 FROM chains c WHERE c.snapshotId = e.snapshotId AND c.cur = e.currencyCode)
UNION ALL
SELECT c.snapshotId, c.cur, TIMESTAMP '2027-01-10 11:45:00', TIMESTAMP '2027-01-10 12:00:00',
       CASE WHEN c.failed THEN 'FAILED' ELSE 'SUCCEEDED' END,
       CASE WHEN c.failed THEN 0 ELSE coalesce(n.processed, 0) END
FROM chains c LEFT JOIN counts n ON c.snapshotId = n.snapshotId AND c.cur = n.cur
