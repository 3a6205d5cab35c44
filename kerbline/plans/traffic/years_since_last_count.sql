-- uses: stg_traffic_counts
SELECT e.count_point_id, e.year, e.all_motor_vehicles AS estimated_flow, c.year AS counted_year,
    c.all_motor_vehicles AS counted_flow, e.year - c.year AS years_since
FROM stg_traffic_counts e
ASOF LEFT JOIN (SELECT * FROM stg_traffic_counts WHERE estimation_method = 'Counted') c
    ON c.count_point_id = e.count_point_id AND c.year < e.year
WHERE e.estimation_method = 'Estimated' AND e.count_point_id IS NOT NULL AND e.year IS NOT NULL
