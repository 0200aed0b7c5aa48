SELECT 'prices' AS tableName, count(*) AS rows, 23 AS columns FROM prices
UNION ALL SELECT 'runs', count(*), 6 FROM runs
UNION ALL SELECT 'snapshot_map', count(*), 4 FROM snapshot_map
UNION ALL SELECT 'feed_items', count(*), 26 FROM feed_items
UNION ALL SELECT 'feed_pages', count(*), 5 FROM feed_pages
