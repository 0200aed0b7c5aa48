SELECT meterId, currencyCode, min(effectiveStartDate) AS firstStart, max(effectiveStartDate) AS lastStart,
       count(*) AS versions, arg_max_null(retailPrice, effectiveStartDate) AS currentPrice,
       max(effectiveStartDate) > TIMESTAMP '2027-01-10 00:00:00' AS futureDated,
       coalesce(arg_max_null(retailPrice, effectiveStartDate) = 0, true) AS zeroOrMissing
FROM p GROUP BY meterId, currencyCode
