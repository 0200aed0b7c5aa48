SELECT snapshotId, currencyCode AS currency, startedUtc, finishedUtc, status, itemCount, durationSeconds,
       coalesce(CASE WHEN upper(rtrim(status, ' ')) = 'SUCCEEDED' AND itemCount > 0 AND durationSeconds <> 0
                     THEN itemCount::DOUBLE / durationSeconds END, 0.0) AS itemsPerSecond
FROM (
  SELECT *, CAST(date_diff('second', date_trunc('second', startedUtc), date_trunc('second', finishedUtc)) AS BIGINT) AS durationSeconds
  FROM runs
) r
ORDER BY startedUtc DESC, snapshotId, currencyCode LIMIT 20
