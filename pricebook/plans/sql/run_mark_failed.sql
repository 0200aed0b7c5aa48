SELECT snapshotId, currencyCode, startedUtc,
       CASE WHEN hit THEN TIMESTAMP '2027-01-10 12:00:00' ELSE finishedUtc END AS finishedUtc,
       CASE WHEN hit THEN 'FAILED' ELSE status END AS status, itemCount
FROM (SELECT *, snapshotId = '202612' AND upper(rtrim(status, ' ')) = 'RUNNING' AS hit FROM runs)
