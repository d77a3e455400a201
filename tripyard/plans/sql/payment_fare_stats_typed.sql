-- Fare and tip statistics per payment code over typed trips.
SELECT payment_type, CAST(n AS BIGINT) AS trip_count,
       CAST(sign(fs) * ((2 * abs(fs) * 100 + n) // (2 * n)) AS DOUBLE) / 10000 AS avg_fare,
       CAST(sign(ts) * ((2 * abs(ts) * 100 + n) // (2 * n)) AS DOUBLE) / 10000 AS avg_tip
FROM (SELECT payment_type, count(*) AS n,
             CAST(sum(round(fare_amount * 100)) AS HUGEINT) AS fs,
             CAST(sum(round(tip_amount * 100)) AS HUGEINT) AS ts
      FROM trips
      WHERE fare_amount > 0 AND isfinite(fare_amount) AND tip_amount IS NOT NULL AND isfinite(tip_amount)
      GROUP BY 1)
