-- uses: page_verdicts
WITH records AS (
    SELECT year, unnest(entries) AS r FROM page_verdicts
), declared AS (
    SELECT column_name AS field, column_type <> 'VARCHAR' AS is_numeric
    FROM (DESCRIBE traffic_counts_clean)
    WHERE column_name NOT IN ('geometry', 'loaded_at')
), fields AS (
    SELECT year, unnest(json_keys(r)) AS field FROM records
    UNION
    SELECT year, unnest((SELECT list(field) FROM declared)) FROM (SELECT DISTINCT year FROM records)
)
SELECT year, field, is_numeric IS NOT NULL AS expected,
    count(*) FILTER (json_exists(r, field)) AS present,
    count(*) - present AS absent,
    count(*) FILTER (json_type(r, field) = 'NULL') AS null_values,
    if(is_numeric,
        count(*) FILTER (NOT regexp_full_match(r ->> field, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')),
        NULL) AS not_numeric
FROM fields JOIN records USING (year) LEFT JOIN declared USING (field)
GROUP BY year, field, is_numeric
