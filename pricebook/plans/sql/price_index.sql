WITH p AS (SELECT DISTINCT * FROM prices),
named AS (
  SELECT meterId, currencyCode, lower(rtrim(arg_max(struct_pack(f := serviceFamily), effectiveStartDate).f, ' ')) AS k,
         date_trunc('month', min(effectiveStartDate))::DATE AS lo, date_trunc('month', max(effectiveStartDate))::DATE AS hi
  FROM p GROUP BY 1, 2
),
span AS (SELECT currencyCode, k, min(lo) AS lo, max(hi) AS hi FROM named GROUP BY 1, 2),
months AS (SELECT currencyCode, k, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM span),
grid AS (
  SELECT m.currencyCode, m.k, m.month, n.meterId, m.month + INTERVAL 1 MONTH AS month_end
  FROM months m JOIN named n ON m.currencyCode = n.currencyCode AND m.k IS NOT DISTINCT FROM n.k
),
priced AS (
  SELECT g.*, p.retailPrice::DOUBLE AS price
  FROM grid g ASOF LEFT JOIN p ON g.meterId = p.meterId AND g.currencyCode = p.currencyCode AND g.month_end > p.effectiveStartDate
),
pairs AS (SELECT *, lag(price) OVER (PARTITION BY currencyCode, meterId ORDER BY month) AS before FROM priced),
changes AS (
  SELECT currencyCode, k, month, count(*) FILTER (WHERE price > 0 AND before > 0) AS meters,
         coalesce(avg(CASE WHEN price > 0 AND before > 0 THEN ln(price / before) END), 0) AS change
  FROM pairs GROUP BY 1, 2, 3
),
names AS (SELECT lower(rtrim(serviceFamily, ' ')) AS k, rtrim(min(serviceFamily), ' ') AS serviceFamily FROM p GROUP BY 1)
SELECT c.currencyCode, n.serviceFamily, c.month::DATE AS month, c.meters, exp(c.change) AS monthChange,
       100 * exp(sum(c.change) OVER (PARTITION BY c.currencyCode, c.k ORDER BY c.month)) AS priceIndex
FROM changes c LEFT JOIN names n ON c.k = n.k
