-- Trip-weighted histogram of zone-hour mean fares in 2024.
SELECT fare_bucket, count FROM fare_dist
