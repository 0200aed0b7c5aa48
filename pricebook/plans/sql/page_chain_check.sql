WITH RECURSIVE pg AS (
  SELECT snapshotId, currencyCode, pageIndex,
         bool_and(coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)) AS readable,
         min(CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
                  THEN json_extract_string(body, '$.NextPageLink') END) AS link
  FROM feed_pages GROUP BY ALL
),
nodes AS (
  SELECT *, CAST(regexp_extract(link, '\$skip=(\d+)', 1) AS BIGINT) // 100 + 1 AS succ FROM pg
),
walk AS (
  SELECT snapshotId, currencyCode, min(pageIndex) AS page, [min(pageIndex)] AS seen
  FROM nodes GROUP BY ALL
  UNION ALL
  SELECT w.snapshotId, w.currencyCode, n2.pageIndex, list_append(w.seen, n2.pageIndex)
  FROM walk w
  JOIN nodes n1 ON n1.snapshotId = w.snapshotId AND n1.currencyCode = w.currencyCode AND n1.pageIndex = w.page
  JOIN nodes n2 ON n2.snapshotId = w.snapshotId AND n2.currencyCode = w.currencyCode AND n2.pageIndex = n1.succ
  WHERE n1.readable AND NOT list_contains(w.seen, n2.pageIndex)
),
last AS (
  SELECT snapshotId, currencyCode, arg_max(page, len(seen)) AS page, max(len(seen)) AS reached FROM walk GROUP BY ALL
)
SELECT s.snapshotId, s.currencyCode, s.pages, s.firstPage, CAST(l.reached AS BIGINT) AS reached,
       n.readable AND n.link IS NULL AS ended,
       CASE WHEN NOT (n.readable AND n.link IS NULL) THEN l.page END AS brokenAt
FROM (SELECT snapshotId, currencyCode, count(*) AS pages, min(pageIndex) AS firstPage FROM nodes GROUP BY ALL) s
JOIN last l ON s.snapshotId = l.snapshotId AND s.currencyCode = l.currencyCode
JOIN nodes n ON n.snapshotId = l.snapshotId AND n.currencyCode = l.currencyCode AND n.pageIndex = l.page
