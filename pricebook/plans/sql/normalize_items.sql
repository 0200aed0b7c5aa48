SELECT snapshotId, pageIndex, itemIndex, meterId, d AS effectiveStartDate, cur AS currencyCode, retailPrice, unitPrice,
       unitOfMeasure, armRegionName, location, productId, productName, skuId, skuName, serviceId, serviceName,
       serviceFamily, meterName, armSkuName, reservationTerm, type, coalesce(isPrimaryMeterRegion, false) AS isPrimaryMeterRegion,
       tierMinimumUnits, availabilityId
FROM (
  SELECT *, upper(trim(currencyCode)) AS cur,
         CASE WHEN regexp_matches(effectiveStartDate, '^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?Z?)?$')
              THEN try_cast(substr(effectiveStartDate, 1, 10) || ' ' ||
                            coalesce(nullif(substr(effectiveStartDate, 12, 8), ''), '00:00:00') ||
                            coalesce(substr(regexp_extract(effectiveStartDate, '(\.\d+)', 1), 1, 7), '') AS TIMESTAMP)
         END AS d
  FROM feed_items
) x
