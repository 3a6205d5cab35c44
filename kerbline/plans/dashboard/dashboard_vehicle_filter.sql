-- uses: borough_vehicle_totals
SELECT year, vehicle_type, borough, vehicles,
    rank() OVER (PARTITION BY year, vehicle_type ORDER BY vehicles DESC)::INT AS borough_rank,
    100 * vehicles / nullif(sum(vehicles) OVER (PARTITION BY year, vehicle_type), 0) AS region_share_pct
FROM borough_vehicle_totals
WHERE vehicles IS NOT NULL
