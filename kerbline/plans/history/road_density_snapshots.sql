WITH dated AS (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS day FROM roads_clean
), staged AS (
    SELECT DISTINCT ON (snapshot_date, road_id) *
    FROM (SELECT DISTINCT day AS snapshot_date FROM dated) JOIN dated ON day <= snapshot_date
    WHERE geometry IS NOT NULL
    ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT snapshot_date, s.borough, road_type, count(*) AS road_count, sum(length_m) / 1000 AS length_km,
    length_km / nullif(area_km2, 0) AS density
FROM staged s LEFT JOIN borough_areas a ON lower(a.borough) = lower(s.borough)
WHERE s.borough <> 'Unknown' AND length_m <> 0
GROUP BY snapshot_date, s.borough, road_type, area_km2
