-- One feature row per clean trip, with the route's mean fare.
SELECT c.pickup_ts, c.zone_id AS pickup_zone_id, c.dropoff_zone_id,
       CAST(c.zone_id AS VARCHAR) || '-' || CAST(c.dropoff_zone_id AS VARCHAR) AS zone_pair,
       CAST(hour(c.pickup_utc) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(c.pickup_utc) + 1 AS INTEGER) AS day_of_week,
       CAST(month(c.pickup_utc) AS INTEGER) AS month,
       c.trip_distance,
       CASE WHEN c.trip_distance < 1 THEN 'short' WHEN c.trip_distance < 5 THEN 'medium'
            WHEN c.trip_distance < 15 THEN 'long' ELSE 'very_long' END AS distance_bucket,
       c.passenger_count,
       r.zone_pair_avg_fare,
       c.fare_amount
FROM clean c
JOIN (SELECT zone_id, dropoff_zone_id, avg(fare_amount) AS zone_pair_avg_fare FROM clean GROUP BY 1, 2) r
  ON c.zone_id = r.zone_id AND c.dropoff_zone_id = r.dropoff_zone_id
