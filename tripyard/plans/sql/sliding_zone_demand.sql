-- Trips and mean fare per zone over 15-minute windows sliding by 5 minutes.
SELECT zone_id, window_start, window_end, trip_count, avg_fare FROM sliding
