-- shared prefix: landed items once, typed, with write batch and validity
WITH fi AS (SELECT DISTINCT * FROM feed_items),
t AS (
  SELECT *, upper(trim(currencyCode)) AS cur, itemIndex // 90 AS batchIndex,
         CASE WHEN regexp_matches(effectiveStartDate, '^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?Z?)?$')
              THEN try_cast(substr(effectiveStartDate, 1, 10) || ' ' ||
                            coalesce(nullif(substr(effectiveStartDate, 12, 8), ''), '00:00:00') ||
                            coalesce(substr(regexp_extract(effectiveStartDate, '(\.\d+)', 1), 1, 7), '') AS TIMESTAMP)
         END AS d
  FROM fi
),
v AS (SELECT * FROM t WHERE meterId IS NOT NULL AND d IS NOT NULL)
