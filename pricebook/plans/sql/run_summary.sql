SELECT *, CASE WHEN upper(rtrim(status, ' ')) = 'SUCCEEDED' AND itemCount > 0 AND durationSeconds <> 0
               THEN itemCount::DOUBLE / durationSeconds END AS itemsPerSecond
FROM (
  SELECT snapshotId, currencyCode, startedUtc, finishedUtc, status, itemCount,
         CAST(date_diff('second', date_trunc('second', startedUtc), date_trunc('second', finishedUtc)) AS BIGINT) AS durationSeconds
  FROM runs
) r
