SELECT meterId, currencyCode, effectiveStartDate, retailPrice, unitPrice, unitOfMeasure, armRegionName,
       location, productName, skuName, serviceName, serviceFamily, meterName, armSkuName, type, lastSeenUtc
FROM cur
