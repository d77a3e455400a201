-- Payment-code statistics from exported CSV lines; means to 4 places, half away from zero.
SELECT pay_v AS payment_type, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sign(sum(fare_u)) * ((2 * abs(sum(fare_u)) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 10000 AS avg_fare,
       CAST(sign(sum(tip_u)) * ((2 * abs(sum(tip_u)) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 10000 AS avg_tip
FROM text_values
WHERE pay_parsed AND fare_u > 0
GROUP BY 1
