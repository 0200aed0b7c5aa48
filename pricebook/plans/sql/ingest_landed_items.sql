, s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cur, meterId, d
                                 ORDER BY snapshotId DESC, pageIndex DESC, batchIndex DESC, itemIndex ASC) AS rn
    FROM v
  ) x WHERE rn = 1
)
SELECT * FROM stored p
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.meterId = p.meterId AND s.d = p.effectiveStartDate AND s.cur = p.currencyCode)
UNION ALL
SELECT meterId, d, cur, retailPrice, unitPrice, unitOfMeasure, armRegionName, location, productId, productName, skuId,
       skuName, serviceId, serviceName, serviceFamily, meterName, armSkuName, reservationTerm, type,
       coalesce(isPrimaryMeterRegion, false), tierMinimumUnits, availabilityId, TIMESTAMP '2027-01-10 12:00:00'
FROM s
