, k AS (
  SELECT *, lower(rtrim(productName, ' ')) AS a, lower(rtrim(skuName, ' ')) AS b, lower(rtrim(armRegionName, ' ')) AS c,
         lower(rtrim(type, ' ')) AS t, lower(rtrim(reservationTerm, ' ')) AS term, lower(rtrim(unitOfMeasure, ' ')) AS unit
  FROM cur WHERE retailPrice > 0
),
res AS (
  SELECT *, retailPrice::DOUBLE / (split_part(term, ' ', 1)::DOUBLE * 8760) AS per FROM k
  WHERE t = 'reservation' AND regexp_full_match(term, '0*[1-9][0-9]* years?')
),
hour AS (
  SELECT *, retailPrice::DOUBLE / split_part(unit, ' ', 1)::DOUBLE AS per FROM k
  WHERE t = 'consumption' AND regexp_full_match(unit, '0*[1-9][0-9]* hours?')
)
SELECT res.meterId, res.currencyCode, any_value(res.reservationTerm) AS reservationTerm, any_value(res.per) AS reservedHourly,
       min(hour.per) AS hourlyPrice, any_value(res.per) / min(hour.per) AS breakEven
FROM res JOIN hour ON res.currencyCode = hour.currencyCode AND res.a = hour.a AND res.b = hour.b AND res.c = hour.c GROUP BY 1, 2
