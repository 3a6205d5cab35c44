-- uses: mart_borough_traffic_summary, mart_road_density_by_borough, mart_borough_network_summary
SELECT relation, borough, count(*) AS row_count, sum(measure) AS total
FROM (
    SELECT 'stg_traffic_counts' AS relation, borough, all_motor_vehicles::DOUBLE AS measure FROM stg_traffic_counts
    UNION ALL SELECT 'stg_roads', borough, length_m FROM stg_roads
    UNION ALL SELECT 'mart_borough_traffic_summary', borough, total_motor_vehicles FROM mart_borough_traffic_summary
    UNION ALL SELECT 'mart_road_density_by_borough', borough, total_length_km FROM mart_road_density_by_borough
    UNION ALL SELECT 'mart_borough_network_summary', borough, total_road_length_km FROM mart_borough_network_summary
)
GROUP BY relation, borough
