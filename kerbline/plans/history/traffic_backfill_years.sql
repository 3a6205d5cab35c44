-- uses: typed_feed_records
SELECT feed_year, local_authority_name, count(*) AS records, count(DISTINCT count_point_id) AS count_points,
    sum(all_motor_vehicles)::BIGINT AS motor_vehicles, sum(pedal_cycles)::BIGINT AS pedal_cycles
FROM typed_feed_records
WHERE fate = 'loaded'
GROUP BY feed_year, local_authority_name
