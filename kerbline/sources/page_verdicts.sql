WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM traffic_pages)
)
SELECT pull_id, year, page, attempts,
    if(status = 200 AND json_type(doc) = 'OBJECT', json_extract(doc, '$.data[*]'), []) AS entries,
    CASE
        WHEN status <> 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN len(entries) = 0 THEN 'empty_page'
        WHEN page >= coalesce(nullif(try_cast(doc ->> 'last_page' AS DOUBLE), 0),
                              nullif(try_cast(doc ->> 'total_pages' AS DOUBLE), 0)) THEN 'last_page'
    END AS verdict
FROM parsed
