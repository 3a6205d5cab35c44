-- uses: stg_roads
SELECT borough, count(*) AS road_count, count(DISTINCT road_type) AS road_type_count,
    round(sum(length_m::DECIMAL(38, 9)))::DOUBLE / 1000 AS total_road_length_km,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM stg_roads
WHERE borough IS NOT NULL AND length_m <> 0
GROUP BY borough
