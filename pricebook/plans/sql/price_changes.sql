SELECT meterId, currencyCode, effectiveStartDate, previousDate, previousPrice, newPrice,
       CAST(newPrice - previousPrice AS DECIMAL(38,10)) AS change,
       CASE WHEN previousPrice <> 0 THEN (newPrice - previousPrice)::DOUBLE / previousPrice::DOUBLE END AS changeRatio
FROM (
  SELECT meterId, currencyCode, effectiveStartDate, retailPrice AS newPrice,
         lag(effectiveStartDate) OVER w AS previousDate, lag(retailPrice) OVER w AS previousPrice
  FROM p WINDOW w AS (PARTITION BY meterId, currencyCode ORDER BY effectiveStartDate)
) x WHERE previousDate IS NOT NULL
