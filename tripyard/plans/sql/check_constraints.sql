-- Breaches of declared keys, not-null rules and widths.
SELECT 'zones' AS table_name, rule, breaches FROM (
  SELECT count(*) - count(DISTINCT location_id) AS pk_duplicate,
         count(*) FILTER (WHERE location_id IS NULL) AS pk_null,
         count(*) FILTER (WHERE borough IS NULL) AS borough_null,
         count(*) FILTER (WHERE zone_name IS NULL) AS zone_name_null,
         count(*) FILTER (WHERE length(borough) > 50) AS borough_width,
         count(*) FILTER (WHERE length(zone_name) > 100) AS zone_name_width,
         count(*) FILTER (WHERE length(service_zone) > 50) AS service_zone_width
  FROM zones) UNPIVOT (breaches FOR rule IN (pk_duplicate, pk_null, borough_null, zone_name_null, borough_width, zone_name_width, service_zone_width))
UNION ALL
SELECT 'hourly_zone_demand', rule, breaches FROM (
  SELECT count(*) - count(DISTINCT (zone_id, hour_start)) FILTER (WHERE zone_id IS NOT NULL AND hour_start IS NOT NULL) AS pk_duplicate,
         count(*) FILTER (WHERE zone_id IS NULL OR hour_start IS NULL) AS pk_null,
         count(*) FILTER (WHERE trip_count IS NULL) AS trip_count_null,
         count(*) FILTER (WHERE abs(avg_fare) >= 1e8 OR abs(avg_distance) >= 1e8 OR abs(avg_duration_minutes) >= 1e8
                          OR abs(total_revenue) >= 1e10 OR abs(avg_tip_percentage) >= 1000) AS decimal_width
  FROM hourly) UNPIVOT (breaches FOR rule IN (pk_duplicate, pk_null, trip_count_null, decimal_width))
UNION ALL
SELECT 'daily_summary', rule, breaches FROM (
  SELECT count(*) - count(DISTINCT trip_date) AS pk_duplicate,
         count(*) FILTER (WHERE trip_date IS NULL) AS pk_null,
         count(*) FILTER (WHERE abs(total_revenue) >= 1e12 OR abs(avg_fare) >= 1e8 OR abs(avg_trip_distance) >= 1e8
                          OR abs(cash_payment_pct) >= 1000 OR abs(credit_payment_pct) >= 1000 OR abs(avg_passenger_count) >= 100) AS decimal_width
  FROM daily) UNPIVOT (breaches FOR rule IN (pk_duplicate, pk_null, decimal_width))
