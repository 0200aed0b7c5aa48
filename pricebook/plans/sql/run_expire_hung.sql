SELECT snapshotId, currencyCode, startedUtc,
       CASE WHEN hung THEN TIMESTAMP '2027-01-10 12:00:00' ELSE finishedUtc END AS finishedUtc,
       CASE WHEN hung THEN 'FAILED' ELSE status END AS status, itemCount
FROM (SELECT *, upper(rtrim(status, ' ')) = 'RUNNING'
                AND date_diff('hour', date_trunc('hour', startedUtc), TIMESTAMP '2027-01-10 12:00:00') > 2 AS hung FROM runs)
