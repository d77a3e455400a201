-- Events of each topic partition that come later than some watermark delays allow.
SELECT "partition", delay_minutes, count(*) AS event_count,
       count(*) FILTER (late > delay_minutes * CAST(60000000 AS BIGINT)) AS late_count,
       count(*) FILTER (late > delay_minutes * CAST(60000000 AS BIGINT)) / CAST(count(*) AS DOUBLE) AS late_share,
       max(late) / 1e6 AS max_late_seconds
FROM (SELECT "partition", max(epoch_us(event_utc)) OVER (PARTITION BY "partition" ORDER BY "offset") - epoch_us(event_utc) AS late
      FROM decoded_events JOIN trip_events USING ("partition", "offset")
      WHERE event_utc AT TIME ZONE 'UTC' <= "timestamp"),
     (VALUES (0), (5), (10), (30), (60), (360), (1440)) AS delays(delay_minutes)
GROUP BY "partition", delay_minutes
