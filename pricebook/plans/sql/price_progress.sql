SELECT 'Prices' AS label, count(*) AS rowCount, count(DISTINCT currencyCode) AS currencyCount, max(lastSeenUtc) AS lastSeen FROM p
