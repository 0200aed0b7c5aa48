SELECT currencyCode, CAST(rank AS INTEGER) AS rank, name, meterCount, avgPrice, minPrice, maxPrice FROM (
  SELECT *, row_number() OVER (PARTITION BY currencyCode ORDER BY meterCount DESC, name ASC) AS rank FROM (
    SELECT currencyCode, rtrim(min(serviceName), ' ') AS name, count(DISTINCT meterId) AS meterCount,
           avg(retailPrice)::DOUBLE AS avgPrice, min(retailPrice)::DOUBLE AS minPrice, max(retailPrice)::DOUBLE AS maxPrice
    FROM cur WHERE retailPrice > 0 AND serviceName IS NOT NULL
    GROUP BY currencyCode, lower(rtrim(serviceName, ' '))
  ) g
) r WHERE rank <= 15
