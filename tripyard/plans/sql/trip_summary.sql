-- Headline KPIs for 2024 from the hourly mart.
SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS total_trips,
       coalesce(CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT)) AS DOUBLE) / 100, 0.0) AS total_revenue,
       coalesce(CAST(sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_fare), 0.0) AS avg_fare,
       coalesce(CAST(sum(CAST(round(avg_tip_percentage * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_tip_percentage), 0.0) AS avg_tip_pct,
       coalesce(CAST(sum(CAST(round(avg_distance * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_distance), 0.0) AS avg_distance
FROM hourly_2024
