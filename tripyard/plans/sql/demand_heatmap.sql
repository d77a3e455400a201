-- Dense zone by hour grid of the twenty busiest zones, with relative intensity.
SELECT g.zone_id, coalesce(n.zone_name, 'Zone ' || CAST(g.zone_id AS VARCHAR)) AS name, g.hour,
       coalesce(p.avg_trip_count, 0.0) AS value,
       coalesce(p.avg_trip_count, 0.0) / greatest(1.0, max(coalesce(p.avg_trip_count, 0.0)) OVER ()) AS intensity
FROM (SELECT r.zone_id, CAST(h.hour AS INTEGER) AS hour FROM ranked_zones r, range(24) AS h(hour) WHERE r.zone_rank <= 20) g
LEFT JOIN profile p ON p.zone_id = g.zone_id AND p.hour = g.hour
LEFT JOIN (SELECT DISTINCT zone_id, zone_name FROM profile) n ON n.zone_id = g.zone_id
