-- Mean fare and trip count per directed route over clean trips.
SELECT zone_id AS pickup_zone_id, dropoff_zone_id, avg(fare_amount) AS zone_pair_avg_fare, count(*) AS trip_count
FROM clean GROUP BY 1, 2
