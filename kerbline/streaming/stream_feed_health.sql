SELECT to_timestamp((epoch_us(fetched_at) // 900000000 - back) * 900) AS window_start, count(*) AS pages,
    sum(attempts)::BIGINT AS requests, count(*) FILTER (attempts > 1) AS retried_pages,
    count(*) FILTER (status <> 200) AS failed_pages
FROM (SELECT *, unnest(range(4)) AS back FROM (SELECT DISTINCT * FROM traffic_pages))
GROUP BY window_start
