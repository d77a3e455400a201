-- Estimated cash and card trips and revenue in 2024.
SELECT payment_type, trip_count, revenue FROM breakdown
