-- The live table when all messages arrive in one micro-batch: windows of known zones.
SELECT zone_id, window_start, window_end, trip_count, avg_fare FROM live_rows
