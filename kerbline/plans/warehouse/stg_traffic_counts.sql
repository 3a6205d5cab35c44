WITH latest AS (
    SELECT DISTINCT ON (count_point_id, year) *
    FROM traffic_counts_clean
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
), parsed AS (
    SELECT *, regexp_extract(geometry, '(?i)^\s*POINT\s*\(\s*([-+.\de]+)\s+([-+.\de]+)\s*\)\s*$', ['x', 'y']) AS xy
    FROM latest
), typed AS (
    SELECT * EXCLUDE (xy) REPLACE (
        count_point_id::VARCHAR AS count_point_id,
        try_cast(round(easting) AS BIGINT) AS easting,
        try_cast(round(northing) AS BIGINT) AS northing,
        if(abs(try_cast(xy.x AS DOUBLE)) <= 180 AND abs(try_cast(xy.y AS DOUBLE)) <= 90, geometry, NULL) AS geometry)
    FROM parsed
)
SELECT * RENAME (local_authority_name AS borough, geometry AS geog) FROM typed
