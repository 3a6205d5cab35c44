-- uses: latest_roads
WITH outlined AS (
    -- The text with every vertex reduced to a star and without spaces.
    SELECT road_id, geometry, regexp_replace(regexp_replace(upper(geometry),
        '[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?\s+[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?', '*', 'g'), '\s', '', 'g') AS outline
    FROM latest_roads
), parts AS (
    SELECT road_id, [regexp_extract_all(vertex, '\S+')::DOUBLE[] FOR vertex IN string_split(part, ',')] AS line, part_no
    FROM (
        SELECT road_id, unnest(lists) AS part, generate_subscripts(lists, 1) AS part_no
        FROM (
            SELECT road_id, regexp_extract_all(geometry, '\(([^()]+)\)', 1) AS lists
            FROM outlined
            WHERE outline SIMILAR TO
                'POINT\(\*\)|LINESTRING\(\*(,\*)+\)|MULTILINESTRING\(\(\*(,\*)+\)(,\(\*(,\*)+\))*\)'))
), edges AS (
    SELECT road_id, part_no, i, line[i] AS p, coalesce(line[i + 1], line[i]) AS q,
        [cos(radians(p[2])) * cos(radians(p[1])), cos(radians(p[2])) * sin(radians(p[1])), sin(radians(p[2]))] AS a,
        [cos(radians(q[2])) * cos(radians(q[1])), cos(radians(q[2])) * sin(radians(q[1])), sin(radians(q[2]))] AS b,
        tan(asin(least(1, list_distance(a, b) / 2))) AS weight
    FROM (SELECT *, generate_subscripts(line, 1) AS i FROM parts)
), centroids AS (
    SELECT road_id, first(p ORDER BY part_no, i) AS origin, sum(weight) > 0 AS has_length,
        sum(weight * (a[1] + b[1])) AS x, sum(weight * (a[2] + b[2])) AS y, sum(weight * (a[3] + b[3])) AS z
    FROM edges
    GROUP BY road_id
    HAVING max(abs(p[1])) <= 180 AND max(abs(p[2])) <= 90
)
SELECT r.road_id, road_name, road_type, borough, length_m, crs_source,
    if(origin IS NULL, NULL, geometry) AS geog,
    if(has_length, degrees(atan2(z, sqrt(x * x + y * y))), origin[2]) AS latitude,
    if(has_length, degrees(atan2(y, x)), origin[1]) AS longitude,
    false AS is_null_geom, coalesce(length_m, 0) = 0 AS is_zero_length, loaded_at
FROM latest_roads r LEFT JOIN centroids c ON r.road_id IS NOT DISTINCT FROM c.road_id
