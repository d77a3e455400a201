-- The latest hour of live windows with zone names, newest first.
SELECT * FROM live_recent
