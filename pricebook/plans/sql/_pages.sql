-- shared prefix: landed pages once, their chains' health, and their items typed
WITH pg AS (
  SELECT snapshotId, currencyCode, pageIndex, min(body) AS body FROM feed_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END GROUP BY ALL
),
chains AS (
  SELECT snapshotId, upper(trim(currencyCode)) AS cur,
         bool_or(NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)) AS failed
  FROM feed_pages GROUP BY ALL
),
raw AS (
  SELECT snapshotId, currencyCode, pageIndex, i AS itemIndex, items[i + 1] AS item
  FROM (SELECT *, coalesce(json_extract(body, '$.Items[*]'), []) AS items FROM pg) q, range(len(items)) r(i)
),
pi AS (
  SELECT snapshotId, currencyCode, pageIndex, CAST(itemIndex AS BIGINT) AS itemIndex,
         json_extract_string(item, '$.meterId') AS meterId,
         json_extract_string(item, '$.effectiveStartDate') AS effectiveStartDate,
         CAST(json_extract_string(item, '$.retailPrice') AS DECIMAL(38,10)) AS retailPrice,
         CAST(json_extract_string(item, '$.unitPrice') AS DECIMAL(38,10)) AS unitPrice,
         json_extract_string(item, '$.unitOfMeasure') AS unitOfMeasure,
         json_extract_string(item, '$.armRegionName') AS armRegionName,
         json_extract_string(item, '$.location') AS location,
         json_extract_string(item, '$.productId') AS productId,
         json_extract_string(item, '$.productName') AS productName,
         json_extract_string(item, '$.skuId') AS skuId,
         json_extract_string(item, '$.skuName') AS skuName,
         json_extract_string(item, '$.serviceId') AS serviceId,
         json_extract_string(item, '$.serviceName') AS serviceName,
         json_extract_string(item, '$.serviceFamily') AS serviceFamily,
         json_extract_string(item, '$.meterName') AS meterName,
         json_extract_string(item, '$.armSkuName') AS armSkuName,
         json_extract_string(item, '$.reservationTerm') AS reservationTerm,
         json_extract_string(item, '$.type') AS type,
         CAST(json_extract(item, '$.isPrimaryMeterRegion') AS BOOLEAN) AS isPrimaryMeterRegion,
         CAST(json_extract_string(item, '$.tierMinimumUnits') AS DECIMAL(38,10)) AS tierMinimumUnits,
         json_extract_string(item, '$.availabilityId') AS availabilityId
  FROM raw
),
ti AS (
  SELECT *, upper(trim(currencyCode)) AS cur, itemIndex // 90 AS batchIndex,
         CASE WHEN regexp_matches(effectiveStartDate, '^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?Z?)?$')
              THEN try_cast(substr(effectiveStartDate, 1, 10) || ' ' ||
                            coalesce(nullif(substr(effectiveStartDate, 12, 8), ''), '00:00:00') ||
                            coalesce(substr(regexp_extract(effectiveStartDate, '(\.\d+)', 1), 1, 7), '') AS TIMESTAMP)
         END AS d
  FROM pi
),
vi AS (SELECT * FROM ti WHERE meterId IS NOT NULL AND d IS NOT NULL),
stored AS (SELECT DISTINCT * FROM prices)
