-- The hourly pickup-zone demand mart.
SELECT zone_id, hour_start, trip_count, avg_fare, avg_distance, avg_duration_minutes, total_revenue, avg_tip_percentage
FROM hourly
