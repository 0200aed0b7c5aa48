, moves AS (
  SELECT meterId, currencyCode, effectiveStartDate, newPrice - previousPrice AS change,
         CASE WHEN previousPrice <> 0 THEN (newPrice - previousPrice)::DOUBLE / previousPrice::DOUBLE END AS changeRatio
  FROM (
    SELECT meterId, currencyCode, effectiveStartDate, retailPrice AS newPrice,
           lag(effectiveStartDate) OVER w AS previousDate, lag(retailPrice) OVER w AS previousPrice
    FROM p WINDOW w AS (PARTITION BY meterId, currencyCode ORDER BY effectiveStartDate)
  ) x
  WHERE previousDate IS NOT NULL
    AND effectiveStartDate > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 365 DAY
    AND effectiveStartDate <= TIMESTAMP '2026-01-01 00:00:00'
)
SELECT m.currencyCode, rtrim(min(p.serviceName), ' ') AS serviceName, count(*) AS newVersions,
       count(*) FILTER (WHERE coalesce(m.change <> 0, false)) AS priceChanges,
       count(DISTINCT CASE WHEN coalesce(m.change <> 0, false) THEN m.meterId END) AS metersChanged,
       avg(CASE WHEN coalesce(m.change <> 0, false) THEN abs(m.changeRatio) END) AS meanAbsChangeRatio
FROM moves m JOIN p ON p.meterId = m.meterId AND p.currencyCode = m.currencyCode AND p.effectiveStartDate = m.effectiveStartDate
WHERE p.serviceName IS NOT NULL
GROUP BY m.currencyCode, lower(rtrim(p.serviceName, ' '))
