-- Trips and revenue per month at three levels: pickup zone, borough and total.
SELECT month, 'zone' AS level, borough, zone_id, CAST(count(*) AS BIGINT) AS trip_count, coalesce(CAST(sum(total_c) AS DOUBLE), 0) / 100 AS total_revenue
FROM (SELECT CAST(month(pickup_utc) AS INTEGER) AS month, c.zone_id, z.borough, total_c FROM clean c LEFT JOIN zones z ON z.location_id = c.zone_id)
GROUP BY ALL
UNION ALL
SELECT CAST(month(pickup_utc) AS INTEGER), 'borough', z.borough, NULL, CAST(count(*) AS BIGINT), coalesce(CAST(sum(total_c) AS DOUBLE), 0) / 100
FROM clean c LEFT JOIN zones z ON z.location_id = c.zone_id GROUP BY 1, 3
UNION ALL
SELECT CAST(month(pickup_utc) AS INTEGER), 'total', NULL, NULL, CAST(count(*) AS BIGINT), coalesce(CAST(sum(total_c) AS DOUBLE), 0) / 100
FROM clean GROUP BY 1
