-- uses: page_verdicts
WITH walked AS (
    SELECT *, count(*) FILTER (verdict IS NULL) OVER (PARTITION BY pull_id, year ORDER BY page) = page AS passed
    FROM page_verdicts
), stopped AS (
    SELECT *, (count(*) FILTER (passed) OVER (PARTITION BY pull_id, year) + 1)::INT AS stop_page FROM walked
)
SELECT pull_id, year, stop_page,
    coalesce(max(verdict) FILTER (page = stop_page), 'missing_page') AS stop_reason,
    stop_reason IN ('empty_page', 'last_page') AS complete,
    coalesce(sum(len(entries)) FILTER (passed OR page = stop_page AND verdict = 'last_page'), 0)::BIGINT AS records,
    count(*) FILTER (page > stop_page) AS ignored_pages, sum(attempts - 1)::BIGINT AS retries
FROM stopped
GROUP BY pull_id, year, stop_page
