SELECT snapshotId, upper(trim(currencyCode)) AS currencyCode, count(*) AS items,
       count(*) FILTER (WHERE landedUtc >= e) AS lateItems,
       max(CASE WHEN landedUtc >= e THEN CAST(floor(epoch(landedUtc - e)) AS BIGINT) END) AS maxDelaySeconds,
       max(landedUtc) AS lastLanded
FROM (SELECT *, CAST(strptime(snapshotId || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP) AS e
      FROM (SELECT DISTINCT * FROM feed_items))
GROUP BY ALL
