SELECT meterId, currencyCode, effectiveStartDate, retailPrice, unitPrice, productName, skuName, serviceName,
       serviceFamily, armRegionName, location, meterName, lastSeenUtc,
       CAST(row_number() OVER (PARTITION BY meterId, currencyCode ORDER BY effectiveStartDate DESC) AS INTEGER) AS priceVersion
FROM p
