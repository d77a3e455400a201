-- The ten zones with most trips in 2024, with names and labels.
SELECT t.zone_id, t.trip_count, t.total_revenue, z.zone_name, z.borough,
       CASE WHEN z.zone_name IS NULL THEN 'Zone ' || CAST(t.zone_id AS VARCHAR)
            WHEN z.borough IS NULL THEN z.zone_name
            ELSE z.zone_name || ' (' || z.borough || ')' END AS zone_label
FROM (SELECT zone_id, CAST(sum(trip_count) AS BIGINT) AS trip_count,
             CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_revenue
      FROM hourly_2024 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10) t
LEFT JOIN zones z ON z.location_id = t.zone_id
ORDER BY t.trip_count DESC, t.zone_id
