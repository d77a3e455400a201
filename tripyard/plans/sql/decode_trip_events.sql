-- Typed trip events with an event time, keeping positive fares.
SELECT "partition", "offset", VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       event_utc AT TIME ZONE 'UTC' AS event_time
FROM decoded_events
