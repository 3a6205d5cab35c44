-- uses: mart_borough_traffic_summary
SELECT own.borough, own.year, own.total_motor_vehicles, prior.total_motor_vehicles AS previous_motor_vehicles,
    100 * (own.total_motor_vehicles - prior.total_motor_vehicles) / nullif(prior.total_motor_vehicles, 0)
        AS motor_growth_pct,
    100 * (own.total_pedal_cycles - prior.total_pedal_cycles) / nullif(prior.total_pedal_cycles, 0)
        AS cycle_growth_pct,
    own.count_points - prior.count_points AS count_points_change
FROM mart_borough_traffic_summary own
LEFT JOIN mart_borough_traffic_summary prior ON prior.borough = own.borough AND prior.year = own.year - 1
WHERE own.year IS NOT NULL
