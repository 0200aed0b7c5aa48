WITH names AS (
  SELECT serviceName FROM prices WHERE serviceName IS NOT NULL
  UNION ALL SELECT serviceName FROM feed_items WHERE serviceName IS NOT NULL
),
sp AS (SELECT serviceName, count(*) AS n FROM names GROUP BY serviceName)
SELECT rtrim(min(serviceName), ' ') AS name, list_sort(list(serviceName)) AS spellings, CAST(sum(n) AS BIGINT) AS rowCount
FROM sp GROUP BY lower(rtrim(serviceName, ' ')) HAVING count(*) >= 2
