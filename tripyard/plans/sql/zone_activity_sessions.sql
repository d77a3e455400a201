-- Stretches of trip events per zone without a pause of more than 15 minutes.
SELECT zone_id, min(event_utc) AT TIME ZONE 'UTC' AS session_start, max(event_utc) AT TIME ZONE 'UTC' AS session_end,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST((2 * sum(fare_c) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_fare
FROM (SELECT *, sum(opens) OVER (PARTITION BY zone_id ORDER BY event_utc, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT PULocationID AS zone_id, event_utc, "partition", "offset", CAST(round(fare_amount * 100) AS HUGEINT) AS fare_c,
                   CASE WHEN event_utc <= lag(event_utc) OVER (PARTITION BY PULocationID ORDER BY event_utc, "partition", "offset") + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens
            FROM decoded_events WHERE event_utc IS NOT NULL))
GROUP BY zone_id, session
