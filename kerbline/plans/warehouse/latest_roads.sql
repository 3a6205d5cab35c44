SELECT DISTINCT ON (road_id) *
FROM roads_clean
WHERE geometry IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
