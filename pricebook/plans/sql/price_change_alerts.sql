SELECT c.meterId, c.currencyCode, p.serviceName, c.effectiveStartDate, c.previousDate, c.previousPrice, c.newPrice, c.changeRatio
FROM (
  SELECT meterId, currencyCode, effectiveStartDate, retailPrice AS newPrice,
         lag(effectiveStartDate) OVER w AS previousDate, lag(retailPrice) OVER w AS previousPrice,
         CASE WHEN lag(retailPrice) OVER w <> 0
              THEN (retailPrice - lag(retailPrice) OVER w)::DOUBLE / (lag(retailPrice) OVER w)::DOUBLE END AS changeRatio
  FROM p WINDOW w AS (PARTITION BY meterId, currencyCode ORDER BY effectiveStartDate)
) c
JOIN cur l ON c.meterId = l.meterId AND c.currencyCode = l.currencyCode AND c.effectiveStartDate = l.effectiveStartDate
JOIN p ON p.meterId = c.meterId AND p.currencyCode = c.currencyCode AND p.effectiveStartDate = c.effectiveStartDate
WHERE c.previousDate IS NOT NULL AND abs(c.changeRatio) > 0.5
