WITH keyed AS (
    SELECT 'roads_clean' AS relation, road_id AS record_id, NULL::BIGINT AS year, loaded_at, to_json(r) AS whole
    FROM roads_clean r
    WHERE road_id IS NOT NULL
    UNION ALL
    SELECT 'traffic_counts_clean', count_point_id::VARCHAR, year, loaded_at, to_json(c)
    FROM traffic_counts_clean c
    WHERE count_point_id IS NOT NULL AND year IS NOT NULL
)
SELECT relation, record_id, year, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
    count(DISTINCT loaded_at) AS loads, count(DISTINCT whole) FILTER (is_latest) > 1 AS latest_conflict
FROM (SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY relation, record_id, year) AS is_latest FROM keyed)
GROUP BY relation, record_id, year
HAVING count(*) > 1
