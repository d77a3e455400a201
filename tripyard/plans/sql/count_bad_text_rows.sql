-- Rejected CSV lines under the two profiles.
SELECT 'zone_hour' AS profile,
       CAST(count(*) FILTER (WHERE NOT zone_parsed OR fare_u <= 0 OR dist_u <= 0) AS BIGINT) AS bad_rows,
       CAST(count(*) AS BIGINT) AS lines
FROM text_values
UNION ALL
SELECT 'payment_fare', CAST(count(*) FILTER (WHERE NOT pay_parsed) AS BIGINT), CAST(count(*) AS BIGINT)
FROM text_values
