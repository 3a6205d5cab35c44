-- uses: stg_traffic_counts
SELECT borough, year, count(*) AS count_points, sum(link_length_km) AS monitored_km,
    sum(all_motor_vehicles * link_length_km * days) FILTER (all_motor_vehicles >= 0) AS motor_vehicle_km,
    sum(all_hgvs * link_length_km * days) FILTER (all_hgvs >= 0) AS hgv_km,
    sum(pedal_cycles * link_length_km * days) FILTER (pedal_cycles >= 0) AS cycle_km
FROM (SELECT *, dayofyear(make_date(year, 12, 31)) AS days FROM stg_traffic_counts)
WHERE borough IS NOT NULL AND year IS NOT NULL AND link_length_km > 0
GROUP BY borough, year
