-- uses: mart_borough_traffic_summary
SELECT year, motor_vehicles, pedal_cycles, buses_and_coaches, monitoring_points,
    round((100 * pedal_cycles / nullif(pedal_cycles + motor_vehicles, 0))::DECIMAL(38, 12), 2)::DOUBLE
        AS cycle_share_pct,
    mean_borough_share_pct
FROM (
    SELECT year, sum(total_motor_vehicles)::BIGINT AS motor_vehicles,
        sum(total_pedal_cycles)::BIGINT AS pedal_cycles,
        sum(total_buses_and_coaches)::BIGINT AS buses_and_coaches,
        sum(count_points)::BIGINT AS monitoring_points, avg(cycle_share_pct) AS mean_borough_share_pct
    FROM mart_borough_traffic_summary
    GROUP BY year
)
