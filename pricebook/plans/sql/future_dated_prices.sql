SELECT p.meterId, p.currencyCode, p.effectiveStartDate, p.retailPrice, p.lastSeenUtc,
       p.effectiveStartDate = l.effectiveStartDate AS isCurrent
FROM p JOIN cur l ON p.meterId = l.meterId AND p.currencyCode = l.currencyCode
WHERE p.effectiveStartDate > TIMESTAMP '2027-01-10 00:00:00'
