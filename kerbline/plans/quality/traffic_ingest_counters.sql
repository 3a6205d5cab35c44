-- uses: typed_feed_records
SELECT year, pulls, failed_pulls, count(fate) AS records,
    count(*) FILTER (fate = 'other_region') AS other_region,
    count(*) FILTER (fate = 'missing_coordinates') AS missing_coordinates,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM (
    SELECT year, count(*) AS pulls, count(*) FILTER (NOT complete) AS failed_pulls
    FROM traffic_pull_audit
    GROUP BY year
)
LEFT JOIN (SELECT feed_year, fate FROM typed_feed_records) ON feed_year = year
GROUP BY year, pulls, failed_pulls
