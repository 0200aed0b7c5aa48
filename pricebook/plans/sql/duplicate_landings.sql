SELECT snapshotId, currencyCode, pageIndex, itemIndex, count(*) AS copies FROM feed_items
GROUP BY ALL HAVING count(*) > 1
