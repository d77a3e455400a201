-- Cash and card shares of their summed estimated trips.
SELECT payment_type, trip_count, revenue,
       CAST(trip_count AS DOUBLE) / greatest(sum(trip_count) OVER (), 1) * 100 AS pct
FROM breakdown
