, s AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY cur, meterId, d ORDER BY snapshotId DESC, pageIndex DESC, batchIndex DESC, itemIndex) = 1
),
both_sides AS (
  SELECT s.meterId, s.d, s.cur, p.meterId IS NOT NULL AS known, p.retailPrice AS oldPrice, s.retailPrice AS newPrice,
         list_filter([
           CASE WHEN s.armRegionName IS DISTINCT FROM p.armRegionName THEN 'armRegionName' END,
           CASE WHEN s.armSkuName IS DISTINCT FROM p.armSkuName THEN 'armSkuName' END,
           CASE WHEN s.availabilityId IS DISTINCT FROM p.availabilityId THEN 'availabilityId' END,
           CASE WHEN coalesce(s.isPrimaryMeterRegion, false) IS DISTINCT FROM p.isPrimaryMeterRegion THEN 'isPrimaryMeterRegion' END,
           CASE WHEN s.location IS DISTINCT FROM p.location THEN 'location' END,
           CASE WHEN s.meterName IS DISTINCT FROM p.meterName THEN 'meterName' END,
           CASE WHEN s.productId IS DISTINCT FROM p.productId THEN 'productId' END,
           CASE WHEN s.productName IS DISTINCT FROM p.productName THEN 'productName' END,
           CASE WHEN s.reservationTerm IS DISTINCT FROM p.reservationTerm THEN 'reservationTerm' END,
           CASE WHEN s.retailPrice IS DISTINCT FROM p.retailPrice THEN 'retailPrice' END,
           CASE WHEN s.serviceFamily IS DISTINCT FROM p.serviceFamily THEN 'serviceFamily' END,
           CASE WHEN s.serviceId IS DISTINCT FROM p.serviceId THEN 'serviceId' END,
           CASE WHEN s.serviceName IS DISTINCT FROM p.serviceName THEN 'serviceName' END,
           CASE WHEN s.skuId IS DISTINCT FROM p.skuId THEN 'skuId' END,
           CASE WHEN s.skuName IS DISTINCT FROM p.skuName THEN 'skuName' END,
           CASE WHEN s.tierMinimumUnits IS DISTINCT FROM p.tierMinimumUnits THEN 'tierMinimumUnits' END,
           CASE WHEN s.type IS DISTINCT FROM p.type THEN 'type' END,
           CASE WHEN s.unitOfMeasure IS DISTINCT FROM p.unitOfMeasure THEN 'unitOfMeasure' END,
           CASE WHEN s.unitPrice IS DISTINCT FROM p.unitPrice THEN 'unitPrice' END
         ], lambda x: x IS NOT NULL) AS differing
  FROM s LEFT JOIN stored p ON s.meterId = p.meterId AND s.d = p.effectiveStartDate AND s.cur = p.currencyCode
)
SELECT meterId, d AS effectiveStartDate, cur AS currencyCode, CASE WHEN known THEN 'update' ELSE 'insert' END AS action,
       CASE WHEN known THEN differing END AS changed, oldPrice, newPrice
FROM both_sides WHERE NOT known OR len(differing) > 0
