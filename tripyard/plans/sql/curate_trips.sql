-- Trips per source file and the first cleaning test they fail, or 'curated'.
SELECT source_file,
       CASE WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND tpep_pickup_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00', false) THEN 'pickup_time'
            WHEN NOT coalesce(fare_amount > 0 AND fare_amount < 500 AND NOT isnan(fare_amount), false) THEN 'fare'
            WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 200 AND NOT isnan(trip_distance), false) THEN 'distance'
            WHEN PULocationID IS NULL THEN 'pickup_zone'
            WHEN DOLocationID IS NULL THEN 'dropoff_zone'
            ELSE 'curated' END AS outcome,
       CAST(count(*) AS BIGINT) AS trip_count
FROM trips GROUP BY ALL
