-- uses: mart_borough_traffic_summary
SELECT *,
    unnest(['cars_and_taxis', 'lgvs', 'hgvs', 'two_wheeled_motor_vehicles', 'pedal_cycles', 'buses_and_coaches'])
        AS vehicle_type,
    unnest([total_cars_and_taxis, total_lgvs, total_hgvs, total_two_wheeled_motor_vehicles, total_pedal_cycles,
        total_buses_and_coaches]) AS vehicles
FROM mart_borough_traffic_summary
