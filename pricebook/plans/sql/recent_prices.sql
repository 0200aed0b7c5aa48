SELECT meterId, currencyCode, effectiveStartDate, retailPrice, productName, lastSeenUtc FROM p
ORDER BY lastSeenUtc DESC, meterId, effectiveStartDate, currencyCode LIMIT 5
