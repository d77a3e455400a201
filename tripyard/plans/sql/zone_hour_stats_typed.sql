-- Zone-hour statistics over typed trips: positive finite fare and distance, any date.
SELECT zone_id, hour, CAST(n AS BIGINT) AS trip_count,
       CAST(sign(fs) * ((2 * abs(fs) * 100 + n) // (2 * n)) AS DOUBLE) / 10000 AS avg_fare,
       CAST(sign(ds) * ((2 * abs(ds) * 100 + n) // (2 * n)) AS DOUBLE) / 10000 AS avg_distance
FROM (SELECT PULocationID AS zone_id,
             strftime(CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H') AS hour,
             count(*) AS n,
             CAST(sum(round(fare_amount * 100)) AS HUGEINT) AS fs,
             CAST(sum(round(trip_distance * 100)) AS HUGEINT) AS ds
      FROM trips
      WHERE tpep_pickup_datetime IS NOT NULL
        AND fare_amount > 0 AND isfinite(fare_amount)
        AND trip_distance > 0 AND isfinite(trip_distance)
      GROUP BY 1, 2)
