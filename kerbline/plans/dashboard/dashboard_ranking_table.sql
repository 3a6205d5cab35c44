-- uses: mart_borough_traffic_summary
WITH measured AS (
    SELECT *,
        unnest(['total_motor_vehicles', 'total_pedal_cycles', 'total_buses_and_coaches',
            'avg_motor_vehicles_per_point', 'cycle_share_pct']) AS sort_by,
        unnest([total_motor_vehicles, total_pedal_cycles, total_buses_and_coaches,
            avg_motor_vehicles_per_point, cycle_share_pct]) AS measure
    FROM mart_borough_traffic_summary
), ranked AS (
    SELECT *, 'asc' AS direction,
        row_number() OVER (PARTITION BY year, sort_by ORDER BY measure NULLS LAST, borough)::INT AS position
    FROM measured
    UNION ALL
    SELECT *, 'desc', row_number() OVER (PARTITION BY year, sort_by ORDER BY measure DESC NULLS LAST, borough)::INT
    FROM measured
)
SELECT year, sort_by, direction, position, (position + 9) // 10 AS page, borough, total_motor_vehicles,
    total_pedal_cycles, total_buses_and_coaches, avg_motor_vehicles_per_point, cycle_share_pct
FROM ranked
