SELECT * FROM
 (SELECT count(DISTINCT meterId) AS totalMeters, count(DISTINCT lower(rtrim(serviceName, ' '))) AS totalServices,
         count(DISTINCT lower(rtrim(armRegionName, ' '))) AS totalRegions, count(DISTINCT currencyCode) AS totalCurrencies,
         max(lastSeenUtc) AS lastUpdate FROM prices) a,
 (SELECT count(*) AS totalSnapshots,
         CAST(sum(CASE WHEN upper(rtrim(status, ' ')) = 'SUCCEEDED' THEN 1 ELSE 0 END) AS BIGINT) AS successfulSnapshots,
         max(startedUtc) AS lastSnapshotDate FROM runs) b
