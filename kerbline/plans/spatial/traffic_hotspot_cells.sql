-- uses: stg_traffic_counts
WITH placed AS (
    SELECT year, floor(easting / 1000)::BIGINT AS cell_x, floor(northing / 1000)::BIGINT AS cell_y,
        all_motor_vehicles AS flow, avg(all_motor_vehicles) OVER (PARTITION BY year) AS year_mean
    FROM stg_traffic_counts
    WHERE year IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL AND all_motor_vehicles >= 0
)
SELECT c.year, c.cell_x, c.cell_y, count_points, mean_flow, count(*) AS area_points, avg(flow) AS area_mean_flow,
    avg(flow) / nullif(max(year_mean), 0) AS intensity
FROM (SELECT year, cell_x, cell_y, count(*) AS count_points, avg(flow) AS mean_flow FROM placed GROUP BY ALL) c
JOIN placed p ON p.year = c.year AND abs(p.cell_x - c.cell_x) <= 1 AND abs(p.cell_y - c.cell_y) <= 1
GROUP BY ALL
