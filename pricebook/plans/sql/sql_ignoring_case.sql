SELECT currencyCode, count(*) AS meters, count(DISTINCT lower(rtrim(serviceName, ' '))) AS services,
       count(DISTINCT lower(rtrim(skuName, ' '))) AS skus, count(DISTINCT lower(rtrim(armRegionName, ' '))) AS regions,
       max(retailPrice) AS maxPrice
FROM cur WHERE lower(rtrim(serviceFamily, ' ')) = 'compute' GROUP BY currencyCode
