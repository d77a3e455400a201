-- Average trips per zone and hour of day in 2024, with zone names.
SELECT zone_id, hour, avg_trip_count, zone_name, borough FROM profile
