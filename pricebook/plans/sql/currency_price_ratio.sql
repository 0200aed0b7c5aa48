SELECT o.meterId, o.currencyCode, u.retailPrice::DOUBLE AS usdPrice, o.retailPrice::DOUBLE AS price,
       o.retailPrice::DOUBLE / u.retailPrice::DOUBLE AS ratio, o.effectiveStartDate = u.effectiveStartDate AS sameStart
FROM cur o JOIN cur u ON o.meterId = u.meterId AND u.currencyCode = 'USD'
WHERE o.currencyCode <> 'USD' AND o.retailPrice > 0 AND u.retailPrice > 0
