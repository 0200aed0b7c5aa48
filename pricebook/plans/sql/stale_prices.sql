SELECT meterId, currencyCode, effectiveStartDate, retailPrice, serviceName, lastSeenUtc,
       CAST(floor(epoch(TIMESTAMP '2026-01-01 00:00:00' - lastSeenUtc) / 86400) AS BIGINT) AS daysUnseen
FROM cur WHERE lastSeenUtc < TIMESTAMP '2026-01-01 00:00:00'
