-- shared prefix: distinct stored rows, and the newest of them per meter and currency
WITH p AS (SELECT DISTINCT * FROM prices),
cur AS (SELECT DISTINCT ON (meterId, currencyCode) * FROM p ORDER BY meterId, currencyCode, effectiveStartDate DESC)
