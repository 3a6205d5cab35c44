-- uses: mart_borough_traffic_summary
SELECT borough, year, count_points, total_motor_vehicles, total_pedal_cycles, cycle_share_pct
FROM mart_borough_traffic_summary
