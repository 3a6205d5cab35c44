-- uses: latest_roads
SELECT a.borough, area_km2, coalesce(sum(length_m), 0) / 1000 AS total_km,
    total_km / nullif(area_km2, 0) AS total_density,
    coalesce(sum(length_m) FILTER (road_type = 'Motorway'), 0) / 1000 / nullif(area_km2, 0) AS motorway_density,
    coalesce(sum(length_m) FILTER (road_type = 'A Road'), 0) / 1000 / nullif(area_km2, 0) AS a_road_density,
    coalesce(sum(length_m) FILTER (road_type = 'B Road'), 0) / 1000 / nullif(area_km2, 0) AS b_road_density,
    coalesce(sum(length_m) FILTER (road_type IS NULL OR road_type NOT IN ('Motorway', 'A Road', 'B Road')), 0)
        / 1000 / nullif(area_km2, 0) AS other_density
FROM borough_areas a LEFT JOIN latest_roads r ON lower(r.borough) = lower(a.borough)
GROUP BY a.borough, area_km2
