-- Shared definitions for the expected-result queries, in exact integer arithmetic.
-- Money and distance become whole cents; a mean s / n of such integers is rounded
-- half away from zero as sign(s) * ((2 * |s| + n) // (2 * n)).
clean AS (
  SELECT PULocationID AS zone_id,
         DOLocationID AS dropoff_zone_id,
         CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS TIMESTAMP) AS pickup_utc,
         tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts,
         trip_distance, fare_amount, passenger_count, payment_type,
         CAST(round(fare_amount * 100) AS HUGEINT) AS fare_c,
         CAST(round(trip_distance * 100) AS HUGEINT) AS dist_c,
         CAST(round(total_amount * 100) AS HUGEINT) AS total_c,
         CAST(round(tip_amount * 100) AS HUGEINT) AS tip_c,
         CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS HUGEINT) AS secs
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND tpep_pickup_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND fare_amount > 0 AND fare_amount < 500 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND trip_distance < 200 AND NOT isnan(trip_distance)
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
hourly_groups AS (
  SELECT zone_id, date_trunc('hour', pickup_utc) AS hour_utc, count(*) AS n,
         sum(fare_c) AS fare_s, count(fare_c) AS fare_n,
         sum(dist_c) AS dist_s, count(dist_c) AS dist_n,
         sum(total_c) AS total_s,
         sum(secs) AS secs_s, count(secs) AS secs_n,
         -- per-trip tip percentage in units of 1e-16, rounded half away from zero
         sum(sign(tip_c) * ((2 * abs(tip_c) * CAST(1000000000000000000 AS HUGEINT) + fare_c) // (2 * fare_c))) AS tip_s,
         count(tip_c) AS tip_n
  FROM clean GROUP BY ALL
),
hourly AS (
  SELECT zone_id,
         hour_utc AT TIME ZONE 'UTC' AS hour_start,
         hour_utc,
         CAST(n AS BIGINT) AS trip_count,
         CAST(sign(fare_s) * ((2 * abs(fare_s) + fare_n) // (2 * NULLIF(fare_n, 0))) AS DOUBLE) / 100 AS avg_fare,
         CAST(sign(dist_s) * ((2 * abs(dist_s) + dist_n) // (2 * NULLIF(dist_n, 0))) AS DOUBLE) / 100 AS avg_distance,
         CAST(sign(secs_s) * ((2 * abs(secs_s) * 100 + 60 * secs_n) // (120 * NULLIF(secs_n, 0))) AS DOUBLE) / 100 AS avg_duration_minutes,
         CAST(total_s AS DOUBLE) / 100 AS total_revenue,
         CAST(sign(tip_s) * ((2 * abs(tip_s) + tip_n * CAST(100000000000000 AS HUGEINT)) // (2 * NULLIF(tip_n, 0) * CAST(100000000000000 AS HUGEINT))) AS DOUBLE) / 100 AS avg_tip_percentage
  FROM hourly_groups
),
daily_groups AS (
  SELECT CAST(pickup_utc AS DATE) AS trip_date, count(*) AS n,
         sum(total_c) AS total_s,
         sum(fare_c) AS fare_s, count(fare_c) AS fare_n,
         sum(dist_c) AS dist_s, count(dist_c) AS dist_n,
         CAST(count(*) FILTER (WHERE payment_type = 2) AS HUGEINT) AS cash_n,
         CAST(count(*) FILTER (WHERE payment_type = 1) AS HUGEINT) AS card_n,
         CAST(sum(passenger_count) AS HUGEINT) AS pass_s, count(passenger_count) AS pass_n
  FROM clean GROUP BY ALL
),
daily AS (
  SELECT trip_date,
         CAST(n AS BIGINT) AS total_trips,
         CAST(total_s AS DOUBLE) / 100 AS total_revenue,
         CAST(sign(fare_s) * ((2 * abs(fare_s) + fare_n) // (2 * NULLIF(fare_n, 0))) AS DOUBLE) / 100 AS avg_fare,
         CAST(sign(dist_s) * ((2 * abs(dist_s) + dist_n) // (2 * NULLIF(dist_n, 0))) AS DOUBLE) / 100 AS avg_trip_distance,
         CAST((2 * cash_n * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS cash_payment_pct,
         CAST((2 * card_n * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS credit_payment_pct,
         CAST(sign(pass_s) * ((2 * abs(pass_s) * 100 + pass_n) // (2 * NULLIF(pass_n, 0))) AS DOUBLE) / 100 AS avg_passenger_count
  FROM daily_groups
),
hourly_2024 AS (
  SELECT * FROM hourly WHERE hour_utc >= TIMESTAMP '2024-01-01' AND hour_utc < TIMESTAMP '2025-01-01'
),
daily_2024 AS (
  SELECT * FROM daily WHERE trip_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
profile AS (
  SELECT p.zone_id, p.hour, p.avg_trip_count, z.zone_name, z.borough
  FROM (SELECT zone_id, CAST(hour(hour_utc) AS INTEGER) AS hour, avg(trip_count) AS avg_trip_count
        FROM hourly_2024 GROUP BY ALL) p
  LEFT JOIN zones z ON p.zone_id = z.location_id
),
ranked_zones AS (
  SELECT zone_id, round(sum(avg_trip_count), 9) AS total,
         row_number() OVER (ORDER BY round(sum(avg_trip_count), 9) DESC, zone_id) AS zone_rank
  FROM profile GROUP BY zone_id
),
fare_dist AS (
  SELECT CAST((CAST(round(avg_fare * 100) AS BIGINT) // 500) * 5 AS DOUBLE) AS fare_bucket,
         CAST(sum(trip_count) AS BIGINT) AS count
  FROM hourly_2024 WHERE avg_fare > 0 AND avg_fare < 200 GROUP BY 1
),
fare_bins AS (
  SELECT CAST(least(floor(fare_bucket / 10) * 10, 100) AS BIGINT) AS bin, CAST(sum(count) AS BIGINT) AS count
  FROM fare_dist GROUP BY 1 HAVING sum(count) > 0
),
tips AS (
  SELECT hour, coalesce(CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100, 0.0) AS avg_tip_pct
  FROM (SELECT CAST(hour(hour_utc) AS INTEGER) AS hour,
               CAST(sum(round(avg_tip_percentage * 100)) AS HUGEINT) AS s,
               count(avg_tip_percentage) AS n
        FROM hourly_2024 GROUP BY 1)
),
breakdown AS (
  SELECT 'cash' AS payment_type,
         CAST(coalesce((2 * sum(CAST(total_trips AS HUGEINT) * CAST(round(cash_payment_pct * 100) AS HUGEINT)) + 10000) // 20000, 0) AS BIGINT) AS trip_count,
         coalesce(CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT) * CAST(round(cash_payment_pct * 100) AS HUGEINT)) AS DOUBLE) / 1000000, 0.0) AS revenue
  FROM daily_2024
  UNION ALL
  SELECT 'credit_card',
         CAST(coalesce((2 * sum(CAST(total_trips AS HUGEINT) * CAST(round(credit_payment_pct * 100) AS HUGEINT)) + 10000) // 20000, 0) AS BIGINT),
         coalesce(CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT) * CAST(round(credit_payment_pct * 100) AS HUGEINT)) AS DOUBLE) / 1000000, 0.0)
  FROM daily_2024
),
text_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM trip_lines
),
text_fields AS (
  SELECT file_name, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM text_lines
  WHERE t <> '' AND NOT starts_with(t, 'VendorID') AND NOT starts_with(t, 'vendorid')
),
text_parsed AS (
  SELECT *,
         replace(f[2], ' ', 'T') AS pickup_t,
         coalesce(length(replace(f[2], ' ', 'T')) >= 13, false) AS hour_ok,
         coalesce(regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS dist_ok,
         coalesce(regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS fare_ok,
         coalesce(regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS tip_ok,
         coalesce(f[8] = '' OR regexp_full_match(f[8], '[+-]?[0-9]+'), false) AS zone_ok,
         coalesce(f[10] = '' OR regexp_full_match(f[10], '[+-]?[0-9]+'), false) AS pay_ok
  FROM text_fields
),
text_values AS (
  SELECT *,
         CASE WHEN dist_ok THEN CAST(CAST(f[5] AS DECIMAL(20,6)) * 1000000 AS HUGEINT) END AS dist_u,
         CASE WHEN fare_ok THEN CAST(CAST(f[11] AS DECIMAL(20,6)) * 1000000 AS HUGEINT) END AS fare_u,
         CASE WHEN tip_ok THEN CAST(CAST(f[14] AS DECIMAL(20,6)) * 1000000 AS HUGEINT) END AS tip_u,
         CASE WHEN f[8] <> '' AND zone_ok THEN CAST(f[8] AS INTEGER) END AS zone_v,
         CASE WHEN f[10] <> '' AND pay_ok THEN CAST(f[10] AS BIGINT) END AS pay_v,
         hour_ok AND fare_ok AND dist_ok AND zone_ok AS zone_parsed,
         fare_ok AND tip_ok AND pay_ok AS pay_parsed
  FROM text_parsed
),
event_values AS (
  SELECT "partition", "offset",
         CASE WHEN coalesce(try(json_type(try(decode(value))) = 'OBJECT'), false) THEN decode(value) END AS v
  FROM trip_events
),
decoded AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(v, '$.VendorID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.VendorID') AS INTEGER) END AS VendorID,
         CASE WHEN json_type(v, '$.tpep_pickup_datetime') = 'VARCHAR' THEN json_extract_string(v, '$.tpep_pickup_datetime') END AS tpep_pickup_datetime,
         CASE WHEN json_type(v, '$.tpep_dropoff_datetime') = 'VARCHAR' THEN json_extract_string(v, '$.tpep_dropoff_datetime') END AS tpep_dropoff_datetime,
         CASE WHEN json_type(v, '$.passenger_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.passenger_count') AS INTEGER) END AS passenger_count,
         CASE WHEN json_type(v, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.trip_distance') AS DOUBLE) END AS trip_distance,
         CASE WHEN json_type(v, '$.PULocationID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.PULocationID') AS INTEGER) END AS PULocationID,
         CASE WHEN json_type(v, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.DOLocationID') AS INTEGER) END AS DOLocationID,
         CASE WHEN json_type(v, '$.payment_type') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.payment_type') AS INTEGER) END AS payment_type,
         CASE WHEN json_type(v, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.fare_amount') AS DOUBLE) END AS fare_amount,
         CASE WHEN json_type(v, '$.tip_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.tip_amount') AS DOUBLE) END AS tip_amount,
         CASE WHEN json_type(v, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.total_amount') AS DOUBLE) END AS total_amount
  FROM event_values
),
decoded_events AS (
  SELECT *,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)')
              THEN try_cast(replace(tpep_pickup_datetime, 'T', ' ') AS TIMESTAMP) END AS event_utc
  FROM decoded
  WHERE fare_amount > 0
),
windowed AS (
  SELECT PULocationID AS zone_id,
         time_bucket(INTERVAL 5 MINUTE, event_utc) - INTERVAL 5 MINUTE * k AS window_start_utc,
         fare_amount
  FROM decoded_events, range(3) AS r(k)
  WHERE event_utc IS NOT NULL
),
sliding AS (
  SELECT zone_id,
         window_start_utc AT TIME ZONE 'UTC' AS window_start,
         (window_start_utc + INTERVAL 15 MINUTE) AT TIME ZONE 'UTC' AS window_end,
         window_start_utc,
         CAST(count(*) AS BIGINT) AS trip_count,
         CAST(sign(sum(CAST(round(fare_amount * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(fare_amount * 100) AS HUGEINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_fare
  FROM windowed GROUP BY zone_id, window_start_utc
),
live_rows AS (
  SELECT zone_id, window_start, window_end, window_start_utc, trip_count, avg_fare FROM sliding WHERE zone_id IS NOT NULL
),
live_recent AS (
  SELECT l.zone_id, l.window_start, l.window_end, l.trip_count, l.avg_fare, z.zone_name, z.borough
  FROM live_rows l LEFT JOIN zones z ON z.location_id = l.zone_id
  WHERE l.window_start_utc >= (SELECT max(window_start_utc) FROM live_rows) - INTERVAL 1 HOUR
  ORDER BY l.window_start DESC, l.zone_id LIMIT 500
)
