SELECT snapshotId, currencyCode, pageIndex, itemIndex, meterId, effectiveStartDate, retailPrice, unitPrice, unitOfMeasure,
       armRegionName, location, productId, productName, skuId, skuName, serviceId, serviceName, serviceFamily, meterName,
       armSkuName, reservationTerm, type, isPrimaryMeterRegion, tierMinimumUnits, availabilityId
FROM pi
