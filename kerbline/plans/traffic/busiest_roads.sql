-- uses: stg_traffic_counts
SELECT borough, year,
    row_number() OVER (PARTITION BY borough, year ORDER BY avg(all_motor_vehicles) DESC, road_name)::INT AS position,
    road_name, count(*) AS count_points, avg(all_motor_vehicles) AS mean_flow, max(all_motor_vehicles) AS peak_flow
FROM stg_traffic_counts
WHERE borough IS NOT NULL AND year IS NOT NULL AND all_motor_vehicles IS NOT NULL AND road_name NOT IN ('C', 'U')
GROUP BY borough, year, road_name
QUALIFY position <= 10
