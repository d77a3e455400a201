-- Earliest mart rows of zone 161 in March 2024 between 07:00 and 09:59.
SELECT zone_id, hour_start, trip_count, avg_fare, avg_distance, total_revenue
FROM hourly
WHERE hour_utc >= TIMESTAMP '2024-03-01' AND hour_utc < TIMESTAMP '2024-04-01'
  AND hour(hour_utc) BETWEEN 7 AND 9 AND zone_id = 161
ORDER BY hour_start, zone_id LIMIT 5000
