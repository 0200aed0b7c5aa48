SELECT meterId, productName, skuName, serviceName, meterName, armRegionName AS region,
       coalesce(retailPrice::DOUBLE, 0.0) AS price, unitOfMeasure AS unit, effectiveStartDate AS effectiveDate
FROM cur
WHERE currencyCode = 'USD'
  AND (productName ILIKE '%k4 v3%' OR skuName ILIKE '%k4 v3%' OR serviceName ILIKE '%k4 v3%' OR meterName ILIKE '%k4 v3%')
ORDER BY retailPrice DESC NULLS LAST, meterId LIMIT 50
