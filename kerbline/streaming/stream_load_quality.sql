SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS row_count,
    count(*) - count(count_point_id) AS null_ids,
    count(*) - count(year) AS null_years,
    count(*) - count(local_authority_name) AS null_boroughs,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS null_coordinates,
    count(*) FILTER (count_point_id IS NULL OR year IS NULL OR local_authority_name IS NULL
        OR latitude IS NULL OR longitude IS NULL) AS failing_rows
FROM traffic_counts_clean
GROUP BY load_date
