-- uses: mart_borough_traffic_summary, mart_road_density_by_borough, mart_borough_network_summary
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'roads_clean' AS relation, 'road_id' AS column_name, 'not_null' AS test, count(*) AS failures
        FROM roads_clean WHERE road_id IS NULL
    UNION ALL SELECT 'roads_clean', 'geometry', 'not_null', count(*)
        FROM roads_clean WHERE geometry IS NULL
    UNION ALL SELECT 'traffic_counts_clean', 'count_point_id', 'not_null', count(*)
        FROM traffic_counts_clean WHERE count_point_id IS NULL
    UNION ALL SELECT 'traffic_counts_clean', 'year', 'not_null', count(*)
        FROM traffic_counts_clean WHERE year IS NULL
    UNION ALL SELECT 'traffic_counts_clean', 'latitude', 'not_null', count(*)
        FROM traffic_counts_clean WHERE latitude IS NULL
    UNION ALL SELECT 'traffic_counts_clean', 'longitude', 'not_null', count(*)
        FROM traffic_counts_clean WHERE longitude IS NULL
    UNION ALL SELECT 'stg_roads', 'road_id', 'not_null', count(*)
        FROM stg_roads WHERE road_id IS NULL
    UNION ALL SELECT 'stg_roads', 'geog', 'not_null', count(*)
        FROM stg_roads WHERE geog IS NULL
    UNION ALL SELECT 'stg_traffic_counts', 'count_point_id', 'not_null', count(*)
        FROM stg_traffic_counts WHERE count_point_id IS NULL
    UNION ALL SELECT 'stg_traffic_counts', 'year', 'not_null', count(*)
        FROM stg_traffic_counts WHERE year IS NULL
    UNION ALL SELECT 'stg_traffic_counts', 'borough', 'not_null', count(*)
        FROM stg_traffic_counts WHERE borough IS NULL
    UNION ALL SELECT 'stg_traffic_counts', 'geog', 'not_null', count(*)
        FROM stg_traffic_counts WHERE geog IS NULL
    UNION ALL SELECT 'mart_road_density_by_borough', 'borough', 'not_null', count(*)
        FROM mart_road_density_by_borough WHERE borough IS NULL
    UNION ALL SELECT 'mart_road_density_by_borough', 'road_type', 'not_null', count(*)
        FROM mart_road_density_by_borough WHERE road_type IS NULL
    UNION ALL SELECT 'mart_borough_traffic_summary', 'borough', 'not_null', count(*)
        FROM mart_borough_traffic_summary WHERE borough IS NULL
    UNION ALL SELECT 'mart_borough_traffic_summary', 'year', 'not_null', count(*)
        FROM mart_borough_traffic_summary WHERE year IS NULL
    UNION ALL SELECT 'mart_borough_network_summary', 'borough', 'not_null', count(*)
        FROM mart_borough_network_summary WHERE borough IS NULL
    UNION ALL SELECT 'roads_clean', 'road_id', 'unique', count(road_id)
        FROM (SELECT road_id FROM roads_clean GROUP BY road_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_roads', 'road_id', 'unique', count(road_id)
        FROM (SELECT road_id FROM stg_roads GROUP BY road_id HAVING count(*) > 1)
    UNION ALL SELECT 'mart_borough_network_summary', 'borough', 'unique', count(borough)
        FROM (SELECT borough FROM mart_borough_network_summary GROUP BY borough HAVING count(*) > 1)
)
