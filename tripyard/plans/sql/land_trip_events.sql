-- Usable trip events, those with the same message bytes once.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, DOLocationID,
       payment_type, fare_amount, tip_amount, total_amount, event_utc AT TIME ZONE 'UTC' AS event_time
FROM (SELECT d.*, row_number() OVER (PARTITION BY t.value) AS copy
      FROM decoded_events d JOIN trip_events t ON d."partition" = t."partition" AND d."offset" = t."offset"
      WHERE event_utc IS NOT NULL
        AND coalesce(list_has_all(try(json_keys(try(decode(t.value)))), ['tpep_pickup_datetime', 'PULocationID', 'fare_amount']), false))
WHERE copy = 1
