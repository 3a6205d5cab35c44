-- uses: stg_traffic_counts, latest_roads
SELECT relation, borough, count(*) AS row_count,
    count(*) OVER (PARTITION BY relation, lower(borough)) AS spellings,
    lower(borough) IN (SELECT lower(borough) FROM borough_areas) AS has_area,
    lower(borough) IN (SELECT lower(borough) FROM borough_centroids) AS has_centroid
FROM (
    SELECT 'stg_traffic_counts' AS relation, borough FROM stg_traffic_counts
    UNION ALL SELECT 'stg_roads', borough FROM latest_roads
)
WHERE borough IS NOT NULL
GROUP BY relation, borough
