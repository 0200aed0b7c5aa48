SELECT r.snapshotId, r.currencyCode, r.startedUtc,
       CASE WHEN o.c IS NOT NULL THEN TIMESTAMP '2027-01-10 12:00:00' ELSE r.finishedUtc END AS finishedUtc,
       coalesce(o.s, r.status) AS status, CASE WHEN o.c IS NOT NULL THEN o.n ELSE r.itemCount END AS itemCount
FROM runs r LEFT JOIN (VALUES ('USD', 'SUCCEEDED', 1000), ('JPY', 'FAILED', 0)) o(c, s, n)
  ON r.snapshotId = '202612' AND r.currencyCode = o.c
