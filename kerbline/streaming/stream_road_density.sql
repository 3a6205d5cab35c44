-- uses: mart_road_density_by_borough
SELECT borough, road_type, road_count, total_length_km, road_density_km_per_km2
FROM mart_road_density_by_borough
