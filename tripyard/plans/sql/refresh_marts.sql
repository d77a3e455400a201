-- Checks run after the marts are rebuilt.
SELECT 'row_count' AS "check", 'hourly_zone_demand' AS table_name, CAST(count(*) AS BIGINT) AS value, count(*) > 0 AS passed FROM hourly
UNION ALL
SELECT 'row_count', 'daily_summary', CAST(count(*) AS BIGINT), count(*) > 0 FROM daily
UNION ALL
SELECT 'negative_avg_fare', 'hourly_zone_demand', CAST(count(*) FILTER (WHERE avg_fare < 0) AS BIGINT),
       count(*) FILTER (WHERE avg_fare < 0) = 0 FROM hourly
