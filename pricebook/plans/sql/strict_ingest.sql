WITH pg AS (
  SELECT DISTINCT ON (snapshotId, upper(trim(currencyCode)), pageIndex) snapshotId, upper(trim(currencyCode)) AS cur, pageIndex,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok, body
  FROM feed_pages ORDER BY snapshotId, upper(trim(currencyCode)), pageIndex, fetchedUtc DESC, currencyCode
),
it AS (
  SELECT snapshotId, cur, pageIndex, pos, items[pos + 1] AS i
  FROM (SELECT *, coalesce(json_extract(body, '$.Items[*]'), []) AS items FROM pg WHERE ok) q, range(len(items)) r(pos)
),
f AS (SELECT *, i ->> 'meterId' AS meter, i ->> 'effectiveStartDate' AS t FROM it),
judged AS (
  SELECT snapshotId, cur, pageIndex, pos, CASE
    WHEN meter IS NULL THEN 'null_meter' WHEN t IS NULL THEN 'null_date'
    WHEN NOT regexp_matches(t, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$')
      OR try_cast(replace(substr(t, 1, 19), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_date'
    WHEN greatest(length(i ->> 'type'), length(i ->> 'reservationTerm')) > 50
      OR greatest(length(meter), length(i ->> 'productId'), length(i ->> 'serviceId'), length(i ->> 'unitOfMeasure'),
                  length(i ->> 'availabilityId')) > 100
      OR greatest(length(i ->> 'armRegionName'), length(i ->> 'location'), length(i ->> 'skuId'), length(i ->> 'skuName'),
                  length(i ->> 'serviceName'), length(i ->> 'serviceFamily'), length(i ->> 'armSkuName')) > 200
      OR length(i ->> 'meterName') > 300 OR length(i ->> 'productName') > 500 THEN 'too_long' END AS reason
  FROM f
),
bad AS (
  SELECT snapshotId, cur, pageIndex, NULL AS pos, 'bad_body' AS reason FROM pg WHERE NOT ok
  UNION ALL SELECT snapshotId, cur, pageIndex, pos, reason FROM judged WHERE reason IS NOT NULL
),
first AS (SELECT DISTINCT ON (snapshotId, cur) * FROM bad ORDER BY snapshotId, cur, pageIndex, pos)
SELECT c.snapshotId, c.cur AS currencyCode, CASE WHEN first.reason IS NULL THEN 'SUCCEEDED' ELSE 'FAILED' END AS status,
       coalesce(n.items, 0) AS items, coalesce(n.badItems, 0) AS badItems,
       first.pageIndex AS firstBadPage, first.pos AS firstBadItem, first.reason
FROM (SELECT DISTINCT snapshotId, cur FROM pg) c
LEFT JOIN (SELECT snapshotId, cur, count(*) AS items, count(reason) AS badItems FROM judged GROUP BY ALL) n USING (snapshotId, cur)
LEFT JOIN first USING (snapshotId, cur)
