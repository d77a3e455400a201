-- Departures and arrivals per zone and hour, and the cabs gathered since midnight.
SELECT zone_id, hour_utc AT TIME ZONE 'UTC' AS hour_start, departures, arrivals, arrivals - departures AS net_arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY zone_id, CAST(hour_utc AS DATE) ORDER BY hour_utc) AS BIGINT) AS gathered_today,
       z.zone_name, z.borough
FROM (SELECT zone_id, hour_utc, CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals
      FROM (SELECT zone_id, date_trunc('hour', pickup_utc) AS hour_utc, 1 AS leaves FROM clean
            UNION ALL
            SELECT dropoff_zone_id, date_trunc('hour', CAST(dropoff_ts AT TIME ZONE 'UTC' AS TIMESTAMP)), 0 FROM clean WHERE dropoff_ts IS NOT NULL)
      GROUP BY ALL) m
LEFT JOIN zones z ON z.location_id = m.zone_id
