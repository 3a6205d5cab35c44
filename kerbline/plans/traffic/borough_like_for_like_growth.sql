-- uses: stg_traffic_counts
SELECT own.borough, own.year, count(*) AS matched_points,
    count(*) FILTER (own.all_motor_vehicles > prior.all_motor_vehicles) AS rising_points,
    sum(own.all_motor_vehicles)::BIGINT AS flow, sum(prior.all_motor_vehicles)::BIGINT AS previous_flow,
    100 * (flow - previous_flow) / previous_flow AS growth_pct
FROM stg_traffic_counts own
JOIN stg_traffic_counts prior ON prior.count_point_id = own.count_point_id AND prior.year = own.year - 1
WHERE own.borough IS NOT NULL AND own.all_motor_vehicles > 0 AND prior.all_motor_vehicles > 0
GROUP BY own.borough, own.year
