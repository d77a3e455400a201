-- First and last date of the hourly mart.
SELECT CAST(min(hour_utc) AS DATE) AS min_date, CAST(max(hour_utc) AS DATE) AS max_date FROM hourly
