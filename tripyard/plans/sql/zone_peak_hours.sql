-- Busiest hour of each of the five busiest zones of the profile.
SELECT p.zone_id, coalesce(p.zone_name, 'Zone ' || CAST(p.zone_id AS VARCHAR)) AS name, p.borough,
       p.hour AS peak_hour, p.avg_trip_count AS peak_value
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY avg_trip_count DESC, hour) AS rn FROM profile) p
JOIN ranked_zones r ON p.zone_id = r.zone_id
WHERE p.rn = 1 AND r.zone_rank <= 5
