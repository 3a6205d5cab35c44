SELECT lower(trim(name_1, ' ')) AS road_name, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM road_link
WHERE trim(name_1, ' ') <> ''
GROUP BY road_name
QUALIFY 200 * estimated_rows >= total_rows
