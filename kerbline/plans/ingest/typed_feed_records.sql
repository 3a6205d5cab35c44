-- uses: traffic_pull_audit
WITH records AS (
    SELECT pull_id, year AS feed_year, page, generate_subscripts(entries, 1)::INT AS record_no, unnest(entries) AS r
    FROM page_verdicts JOIN traffic_pull_audit USING (pull_id, year)
    WHERE complete AND page <= stop_page
), numbered AS (
    -- The fields that hold a finite decimal number, as doubles.
    SELECT *, map_from_entries([
        {k: field, v: try_cast(trim(r ->> field, E' \t\n\r') AS DOUBLE)} FOR field IN json_keys(r)
        IF regexp_full_match(r ->> field, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
            AND isfinite(try_cast(r ->> field AS DOUBLE))]) AS n
    FROM records
)
SELECT pull_id, feed_year, page, record_no,
    CASE
        WHEN lower(trim(r ->> 'region_name', E' \t\n\r')) IS DISTINCT FROM 'capital' THEN 'other_region'
        WHEN n['latitude'] IS NULL OR n['longitude'] IS NULL THEN 'missing_coordinates'
        ELSE 'loaded'
    END AS fate,
    try_cast(round(n['count_point_id']) AS BIGINT) AS count_point_id,
    try_cast(round(n['year']) AS BIGINT) AS year,
    try_cast(round(n['region_id']) AS BIGINT) AS region_id,
    r ->> 'region_name' AS region_name,
    try_cast(round(n['local_authority_id']) AS BIGINT) AS local_authority_id,
    r ->> 'local_authority_name' AS local_authority_name,
    r ->> 'road_name' AS road_name,
    r ->> 'road_category' AS road_category,
    r ->> 'road_type' AS road_type,
    r ->> 'start_junction_road_name' AS start_junction_road_name,
    r ->> 'end_junction_road_name' AS end_junction_road_name,
    n['easting'] AS easting,
    n['northing'] AS northing,
    n['latitude'] AS latitude,
    n['longitude'] AS longitude,
    n['link_length_km'] AS link_length_km,
    r ->> 'estimation_method' AS estimation_method,
    r ->> 'estimation_method_detailed' AS estimation_method_detailed,
    try_cast(round(n['pedal_cycles']) AS BIGINT) AS pedal_cycles,
    try_cast(round(n['two_wheeled_motor_vehicles']) AS BIGINT) AS two_wheeled_motor_vehicles,
    try_cast(round(n['cars_and_taxis']) AS BIGINT) AS cars_and_taxis,
    try_cast(round(n['buses_and_coaches']) AS BIGINT) AS buses_and_coaches,
    try_cast(round(n['lgvs']) AS BIGINT) AS lgvs,
    try_cast(round(n['hgvs_2_rigid_axle']) AS BIGINT) AS hgvs_2_rigid_axle,
    try_cast(round(n['hgvs_3_rigid_axle']) AS BIGINT) AS hgvs_3_rigid_axle,
    try_cast(round(n['hgvs_4_or_more_rigid_axle']) AS BIGINT) AS hgvs_4_or_more_rigid_axle,
    try_cast(round(n['hgvs_3_or_4_articulated_axle']) AS BIGINT) AS hgvs_3_or_4_articulated_axle,
    try_cast(round(n['hgvs_5_articulated_axle']) AS BIGINT) AS hgvs_5_articulated_axle,
    try_cast(round(n['hgvs_6_articulated_axle']) AS BIGINT) AS hgvs_6_articulated_axle,
    try_cast(round(n['all_hgvs']) AS BIGINT) AS all_hgvs,
    try_cast(round(n['all_motor_vehicles']) AS BIGINT) AS all_motor_vehicles
FROM numbered
