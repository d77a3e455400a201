-- Trip rows of recognised monthly files with the partition taken from the file name.
SELECT *,
       regexp_extract(source_file, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) AS taxi_type,
       CAST(regexp_extract(source_file, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 2) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 3) AS INTEGER) AS month
FROM trips
WHERE regexp_matches(source_file, '^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet')
