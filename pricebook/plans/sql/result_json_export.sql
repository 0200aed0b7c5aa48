SELECT meterId, productName, skuName, serviceName, meterName, armRegionName AS region,
       coalesce(retailPrice::DOUBLE, 0.0) AS price, unitOfMeasure AS unit,
       strftime(effectiveStartDate, '%Y-%m-%dT%H:%M:%S') AS effectiveDate
FROM cur WHERE currencyCode = 'USD'
