-- uses: stg_traffic_counts
SELECT grouping(borough) = 1 AS all_boroughs, grouping(year) = 1 AS all_years,
    grouping(road_type) = 1 AS all_road_types, borough, year, road_type,
    count(*) AS observations, count(DISTINCT count_point_id) AS count_points,
    sum(all_motor_vehicles)::BIGINT AS motor_vehicles, sum(pedal_cycles)::BIGINT AS pedal_cycles,
    avg(all_motor_vehicles) AS mean_motor_vehicles
FROM stg_traffic_counts
WHERE borough IS NOT NULL
GROUP BY CUBE (borough, year, road_type)
HAVING count(*) > 0
