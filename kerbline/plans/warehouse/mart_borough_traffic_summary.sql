-- uses: stg_traffic_counts
SELECT totals.*, latitude, longitude
FROM (
    SELECT borough, year, count(*) AS count_points,
        sum(all_motor_vehicles)::BIGINT AS total_motor_vehicles,
        sum(cars_and_taxis)::BIGINT AS total_cars_and_taxis,
        sum(pedal_cycles)::BIGINT AS total_pedal_cycles,
        sum(buses_and_coaches)::BIGINT AS total_buses_and_coaches,
        sum(lgvs)::BIGINT AS total_lgvs,
        sum(all_hgvs)::BIGINT AS total_hgvs,
        sum(two_wheeled_motor_vehicles)::BIGINT AS total_two_wheeled_motor_vehicles,
        round(avg(all_motor_vehicles)::DECIMAL(38, 8), 1)::DOUBLE AS avg_motor_vehicles_per_point,
        round(avg(pedal_cycles)::DECIMAL(38, 8), 1)::DOUBLE AS avg_pedal_cycles_per_point,
        round((100 * total_pedal_cycles / nullif(total_pedal_cycles + total_motor_vehicles, 0))::DECIMAL(38, 12), 2)
            ::DOUBLE AS cycle_share_pct
    FROM stg_traffic_counts
    WHERE borough IS NOT NULL
    GROUP BY borough, year
) totals
LEFT JOIN borough_centroids c ON lower(c.borough) = lower(totals.borough)
