-- uses: typed_feed_records
SELECT * EXCLUDE (pull_id, feed_year, page, record_no, fate),
    -- Spark writes a number below 0.001 with an exponent, such as 5.0E-4.
    'POINT (' || array_to_string([
        if(x <> 0 AND abs(x) < 0.001, regexp_replace(format('{:.14E}', x), '(\.\d+?)0*E-0?', '\1E-'), x::VARCHAR)
        FOR x IN [longitude, latitude]], ' ') || ')' AS geometry,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS loaded_at
FROM typed_feed_records
WHERE feed_year = 2025 AND fate = 'loaded'
