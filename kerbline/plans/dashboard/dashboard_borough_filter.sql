-- uses: borough_vehicle_totals
SELECT year, vehicle_type, vehicles,
    100 * vehicles / nullif(sum(vehicles) OVER (PARTITION BY year), 0) AS share_pct,
    total_motor_vehicles AS motor_vehicles, count_points AS monitoring_points, cycle_share_pct
FROM borough_vehicle_totals
WHERE borough = 'Marrowgate'
