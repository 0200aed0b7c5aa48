SELECT meterId, meterName, productName, serviceName, armRegionName AS region, retailPrice::DOUBLE AS price,
       unitOfMeasure AS unit
FROM cur WHERE currencyCode = 'USD' AND retailPrice > 0 AND lower(rtrim(skuName, ' ')) = lower('K4 v3')
ORDER BY price DESC, meterId
