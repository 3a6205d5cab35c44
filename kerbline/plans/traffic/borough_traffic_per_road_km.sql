-- uses: stg_traffic_counts, latest_roads
SELECT *, motor_vehicles / road_km AS vehicles_per_road_km, 100 * count_points / road_km AS points_per_100_km
FROM (
    SELECT lower(borough) AS borough, year, count(*) AS count_points,
        sum(all_motor_vehicles)::BIGINT AS motor_vehicles
    FROM stg_traffic_counts
    WHERE borough IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT lower(borough) AS borough, sum(length_m) / 1000 AS road_km FROM latest_roads WHERE length_m > 0 GROUP BY ALL
) USING (borough)
