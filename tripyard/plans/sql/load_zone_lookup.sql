-- The zone dimension, columns taken by position.
SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone_name, service_zone FROM zones
