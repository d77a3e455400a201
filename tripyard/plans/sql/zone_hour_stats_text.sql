-- Zone-hour statistics from exported CSV lines; means to 4 places, half away from zero.
SELECT zone_v AS zone_id, left(pickup_t, 13) AS hour, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sign(sum(fare_u)) * ((2 * abs(sum(fare_u)) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 10000 AS avg_fare,
       CAST(sign(sum(dist_u)) * ((2 * abs(sum(dist_u)) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 10000 AS avg_distance
FROM text_values
WHERE zone_parsed AND fare_u > 0 AND dist_u > 0
GROUP BY 1, 2
