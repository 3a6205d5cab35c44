WITH loads AS (
    SELECT DISTINCT ON (count_point_id, year, loaded_at) *
    FROM traffic_counts_clean
    WHERE count_point_id IS NOT NULL AND year IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
)
SELECT count_point_id, year, loaded_at, lag(loaded_at) OVER in_order AS previous_loaded_at,
    lag(all_motor_vehicles) OVER in_order AS old_flow, all_motor_vehicles AS new_flow,
    100 * (new_flow - old_flow) / nullif(old_flow, 0) AS change_pct
FROM loads
WINDOW in_order AS (PARTITION BY count_point_id, year ORDER BY loaded_at)
QUALIFY previous_loaded_at IS NOT NULL AND new_flow IS DISTINCT FROM old_flow
