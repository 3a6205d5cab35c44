-- uses: mart_borough_traffic_summary
SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY total_motor_vehicles DESC NULLS LAST, borough)::INT AS position,
    borough, total_motor_vehicles
FROM mart_borough_traffic_summary
QUALIFY position <= 10
