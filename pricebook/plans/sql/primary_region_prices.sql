SELECT currencyCode, rtrim(min(serviceName), ' ') AS serviceName, count(DISTINCT meterId) AS meters,
       count(*) FILTER (WHERE coalesce(isPrimaryMeterRegion, false)) AS primaryMeters,
       avg(retailPrice)::DOUBLE AS avgPrice,
       (avg(retailPrice) FILTER (WHERE coalesce(isPrimaryMeterRegion, false)))::DOUBLE AS primaryAvgPrice
FROM cur WHERE retailPrice > 0 AND serviceName IS NOT NULL
GROUP BY currencyCode, lower(rtrim(serviceName, ' '))
