-- The action an idempotent landing run takes for each listed file.
SELECT f.file_name,
       CASE WHEN ok THEN regexp_extract(f.file_name, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) END AS taxi_type,
       CASE WHEN ok THEN CAST(regexp_extract(f.file_name, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 2) AS INTEGER) END AS year,
       CASE WHEN ok THEN CAST(regexp_extract(f.file_name, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 3) AS INTEGER) END AS month,
       CASE WHEN NOT suffix(f.file_name, '.parquet') THEN 'ignored'
            WHEN NOT ok THEN 'unrecognized'
            WHEN l.size_bytes IS NULL THEN 'new'
            WHEN l.size_bytes = f.size_bytes THEN 'skip'
            ELSE 'replace' END AS action
FROM (SELECT *, regexp_matches(file_name, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet') AS ok FROM trip_files) f
LEFT JOIN (SELECT file_name, arg_max(size_bytes, landed_at) AS size_bytes FROM landing_log GROUP BY 1) l
  ON l.file_name = f.file_name
