-- uses: stg_traffic_counts, ingest_traffic_counts
WITH new_load AS (
    SELECT DISTINCT ON (count_point_id, year) * FROM ingest_traffic_counts ORDER BY COLUMNS(*) DESC NULLS LAST
), sides AS (
    SELECT count_point_id, year, borough, all_motor_vehicles, pedal_cycles, loaded_at, true AS stored
    FROM stg_traffic_counts
    UNION ALL
    SELECT count_point_id::VARCHAR, year, local_authority_name, all_motor_vehicles, pedal_cycles, loaded_at, false
    FROM new_load
)
SELECT count_point_id, year,
    CASE WHEN stored THEN 'kept' WHEN count(*) OVER same_key = 1 THEN 'inserted' ELSE 'updated' END AS outcome,
    borough, all_motor_vehicles, pedal_cycles, loaded_at
FROM sides
WHERE count_point_id IS NOT NULL AND year IS NOT NULL
WINDOW same_key AS (PARTITION BY count_point_id, year)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, stored DESC) = 1
