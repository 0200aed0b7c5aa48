SELECT * FROM runs WHERE NOT (snapshotId = '202612' AND currencyCode IN ('USD', 'EUR'))
UNION ALL
SELECT '202612', c, TIMESTAMP '2027-01-10 12:00:00', NULL, 'RUNNING', NULL FROM (VALUES ('USD'), ('EUR')) t(c)
