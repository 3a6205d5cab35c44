-- uses: typed_feed_records
SELECT pull_id, page, record_no, count_point_id, year, local_authority_name, latitude, longitude, pedal_cycles,
    all_motor_vehicles
FROM typed_feed_records
WHERE fate = 'loaded'
