-- uses: borough_vehicle_totals
SELECT *, 100 * vehicles / nullif(sum(vehicles) OVER (PARTITION BY year), 0) AS share_pct
FROM (SELECT year, vehicle_type, sum(vehicles)::BIGINT AS vehicles FROM borough_vehicle_totals GROUP BY ALL)
