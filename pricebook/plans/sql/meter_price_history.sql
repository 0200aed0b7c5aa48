SELECT effectiveStartDate AS date, retailPrice::DOUBLE AS price, armRegionName AS region, unitOfMeasure AS unit
FROM p WHERE meterId = '5b2d9c61-8e04-4f7a-b3c2-e19d0a6f4c28' AND currencyCode = 'USD' AND retailPrice > 0
ORDER BY date ASC
