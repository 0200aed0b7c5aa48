SELECT snapshotId, currencyCode, pageIndex, count(*) AS copies, min(fetchedUtc) AS firstFetchedUtc
FROM feed_pages WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)
GROUP BY ALL
