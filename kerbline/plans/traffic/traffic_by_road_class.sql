-- uses: stg_traffic_counts
SELECT year, road_type, road_category, count(*) AS count_points, avg(all_motor_vehicles) AS mean_flow,
    median(all_motor_vehicles) AS median_flow,
    100 * sum(all_motor_vehicles) / nullif(sum(sum(all_motor_vehicles)) OVER (PARTITION BY year), 0)
        AS year_share_pct,
    100 * sum(all_hgvs) / nullif(sum(all_motor_vehicles) FILTER (all_hgvs IS NOT NULL), 0) AS hgv_share_pct
FROM stg_traffic_counts
WHERE all_motor_vehicles IS NOT NULL
GROUP BY year, road_type, road_category
