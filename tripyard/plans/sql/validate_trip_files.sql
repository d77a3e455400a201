-- Per-file validation of the monthly source files.
WITH listed AS (
  SELECT file_name, column_names IS NOT NULL AS readable,
         CASE WHEN column_names IS NOT NULL THEN
           list_sort(list_filter(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
                                  'fare_amount', 'trip_distance', 'total_amount'], lambda c: NOT list_contains(column_names, c)))
         END AS missing_columns
  FROM trip_files WHERE suffix(file_name, '.parquet')
), counts AS (
  SELECT source_file, count(*) AS n,
         count(*) FILTER (WHERE fare_amount IS NULL) AS fare_nulls,
         count(*) FILTER (WHERE trip_distance IS NULL) AS dist_nulls
  FROM trips GROUP BY 1
), rep AS (
  SELECT l.*, l.readable AND len(l.missing_columns) = 0 AS complete, c.n, c.fare_nulls, c.dist_nulls
  FROM listed l LEFT JOIN counts c ON c.source_file = l.file_name
)
SELECT file_name, readable, missing_columns,
       CASE WHEN complete THEN CAST(coalesce(n, 0) AS BIGINT) END AS row_count,
       CASE WHEN complete AND n > 0 THEN fare_nulls * 100.0 / n END AS fare_null_pct,
       CASE WHEN complete AND n > 0 THEN dist_nulls * 100.0 / n END AS distance_null_pct,
       coalesce(complete AND n > 0 AND fare_nulls * 100 <= 5 * n AND dist_nulls * 100 <= 5 * n, false) AS passed
FROM rep
