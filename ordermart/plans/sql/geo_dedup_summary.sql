SELECT (SELECT count(*) FROM raw_geolocation) AS observations, (SELECT count(*) FROM dim_geography) AS zips
