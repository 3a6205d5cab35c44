-- uses: stg_traffic_counts
SELECT count_point_id, year, borough, estimation_method, pedal_cycles, all_motor_vehicles, loaded_at
FROM stg_traffic_counts
