-- uses: latest_roads
SELECT totals.borough, road_type, road_count, total_length_km, area_km2,
    round((total_length_km / nullif(area_km2, 0))::DECIMAL(38, 10), 4)::DOUBLE AS road_density_km_per_km2,
    loaded_date, latitude, longitude
FROM (
    SELECT borough, road_type, count(*) AS road_count,
        round(sum(length_m::DECIMAL(38, 9)))::DOUBLE / 1000 AS total_length_km,
        make_timestamp(epoch_us(max(loaded_at)))::DATE AS loaded_date
    FROM latest_roads
    WHERE borough <> 'Unknown' AND length_m <> 0
    GROUP BY borough, road_type
) totals
LEFT JOIN borough_areas a ON lower(a.borough) = lower(totals.borough)
LEFT JOIN borough_centroids c ON lower(c.borough) = lower(totals.borough)
