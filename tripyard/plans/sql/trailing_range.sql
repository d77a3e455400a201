-- The trailing 7 days of the data.
SELECT greatest(CAST(min(hour_utc) AS DATE), CAST(max(hour_utc) AS DATE) - 6) AS date_from,
       CAST(max(hour_utc) AS DATE) AS date_to
FROM hourly
