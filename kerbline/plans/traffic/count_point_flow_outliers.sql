-- uses: stg_traffic_counts
SELECT count_point_id, year, all_motor_vehicles AS flow, median(all_motor_vehicles) OVER point AS median_flow,
    CASE WHEN flow > 3 * median_flow THEN 'high' WHEN 3 * flow < median_flow THEN 'low' END AS direction
FROM stg_traffic_counts
WHERE count_point_id IS NOT NULL AND year IS NOT NULL AND all_motor_vehicles IS NOT NULL
WINDOW point AS (PARTITION BY count_point_id)
QUALIFY count(*) OVER point >= 5 AND median_flow > 0 AND direction IS NOT NULL
