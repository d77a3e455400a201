-- Validate-then-land status of each listed file.
SELECT a.file_name,
       CASE WHEN a.action = 'ignored' THEN 'ignored' WHEN NOT v.passed THEN 'rejected' ELSE a.action END AS status,
       CASE WHEN a.action <> 'ignored' AND NOT v.passed THEN
            CASE WHEN NOT v.readable THEN 'unreadable'
                 WHEN len(v.missing_columns) > 0 THEN 'missing_columns'
                 WHEN v.row_count = 0 THEN 'empty'
                 ELSE 'too_many_nulls' END END AS reason
FROM (
  SELECT f.file_name,
         CASE WHEN NOT suffix(f.file_name, '.parquet') THEN 'ignored'
              WHEN NOT regexp_matches(f.file_name, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet') THEN 'unrecognized'
              WHEN l.size_bytes IS NULL THEN 'new'
              WHEN l.size_bytes = f.size_bytes THEN 'skip'
              ELSE 'replace' END AS action
  FROM trip_files f
  LEFT JOIN (SELECT file_name, arg_max(size_bytes, landed_at) AS size_bytes FROM landing_log GROUP BY 1) l
    ON l.file_name = f.file_name
) a
LEFT JOIN (
  SELECT l.file_name, l.readable, l.missing_columns,
         CASE WHEN l.readable AND len(l.missing_columns) = 0 THEN coalesce(c.n, 0) END AS row_count,
         coalesce(l.readable AND len(l.missing_columns) = 0 AND c.n > 0
                  AND c.fare_nulls * 100 <= 5 * c.n AND c.dist_nulls * 100 <= 5 * c.n, false) AS passed
  FROM (SELECT file_name, column_names IS NOT NULL AS readable,
               CASE WHEN column_names IS NOT NULL THEN
                 list_filter(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
                              'fare_amount', 'trip_distance', 'total_amount'], lambda x: NOT list_contains(column_names, x))
               END AS missing_columns
        FROM trip_files WHERE suffix(file_name, '.parquet')) l
  LEFT JOIN (SELECT source_file, count(*) AS n,
                    count(*) FILTER (WHERE fare_amount IS NULL) AS fare_nulls,
                    count(*) FILTER (WHERE trip_distance IS NULL) AS dist_nulls
             FROM trips GROUP BY 1) c ON c.source_file = l.file_name
) v ON v.file_name = a.file_name
