SELECT c.currencyCode, count(*) AS meterCount,
       count(*) FILTER (WHERE m.n = 1) AS onlyHere,
       (SELECT count(DISTINCT meterId) FROM prices WHERE currencyCode = 'USD')
         - count(*) FILTER (WHERE m.hasUsd) AS missingVsUsd
FROM (SELECT DISTINCT meterId, currencyCode FROM prices) c
JOIN (SELECT meterId, count(DISTINCT currencyCode) AS n, bool_or(currencyCode = 'USD') AS hasUsd FROM prices GROUP BY meterId) m
  ON c.meterId = m.meterId
GROUP BY c.currencyCode
