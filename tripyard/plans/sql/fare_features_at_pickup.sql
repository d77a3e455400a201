-- One feature row per clean trip, with the mean fare of the route's trips that had ended before its pickup.
SELECT c.pickup_ts, c.zone_id AS pickup_zone_id, c.dropoff_zone_id,
       CAST(c.zone_id AS VARCHAR) || '-' || CAST(c.dropoff_zone_id AS VARCHAR) AS zone_pair,
       CAST(hour(c.pickup_utc) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(c.pickup_utc) + 1 AS INTEGER) AS day_of_week,
       CAST(month(c.pickup_utc) AS INTEGER) AS month,
       c.trip_distance,
       CASE WHEN c.trip_distance < 1 THEN 'short' WHEN c.trip_distance < 5 THEN 'medium'
            WHEN c.trip_distance < 15 THEN 'long' ELSE 'very_long' END AS distance_bucket,
       c.passenger_count, k.known_trips, k.known_avg_fare, c.fare_amount
FROM clean c
JOIN (SELECT a.zone_id, a.dropoff_zone_id, a.pickup_ts, CAST(count(b.zone_id) AS BIGINT) AS known_trips, avg(b.fare_amount) AS known_avg_fare
      FROM (SELECT DISTINCT zone_id, dropoff_zone_id, pickup_ts FROM clean) a
      LEFT JOIN clean b ON a.zone_id = b.zone_id AND a.dropoff_zone_id = b.dropoff_zone_id AND b.pickup_ts < a.pickup_ts AND b.dropoff_ts < a.pickup_ts
      GROUP BY ALL) k
  ON c.zone_id = k.zone_id AND c.dropoff_zone_id = k.dropoff_zone_id AND c.pickup_ts = k.pickup_ts
