-- uses: stg_traffic_counts
WITH known AS (
    SELECT count_point_id, year, all_motor_vehicles::DOUBLE AS flow,
        lag(year) OVER in_order AS year_before, lag(all_motor_vehicles) OVER in_order AS flow_before
    FROM stg_traffic_counts
    WHERE count_point_id IS NOT NULL AND year IS NOT NULL AND all_motor_vehicles >= 0
    WINDOW in_order AS (PARTITION BY count_point_id ORDER BY year)
)
SELECT count_point_id, year, flow, false AS filled FROM known
UNION ALL
SELECT count_point_id, gap, flow_before + (flow - flow_before) * (gap - year_before) / (year - year_before), true
FROM (SELECT *, unnest(range(year_before + 1, year)) AS gap FROM known WHERE year - year_before BETWEEN 2 AND 6)
