WITH loads AS (
    SELECT DISTINCT ON (road_id, loaded_at) *, to_json((road_name, road_type, borough, length_m, geometry)) AS state
    FROM roads_clean
    WHERE road_id IS NOT NULL AND geometry IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
), changes AS (
    SELECT * FROM loads
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY road_id ORDER BY loaded_at)
)
SELECT road_id, row_number() OVER in_order::INT AS version, road_name, road_type, borough, length_m, geometry,
    loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY road_id ORDER BY loaded_at)
