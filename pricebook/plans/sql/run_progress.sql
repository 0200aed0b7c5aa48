SELECT 'Runs' AS label, count(*) AS runCount, max(startedUtc) AS latestStart, max(upper(rtrim(status, ' '))) AS maxStatus FROM runs
