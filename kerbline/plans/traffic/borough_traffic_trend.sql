-- uses: stg_traffic_counts
SELECT borough, count(*) AS years, regr_slope(flow, year) AS slope,
    if(count(DISTINCT flow) > 1, corr(flow, year) ** 2, NULL) AS r_squared, max(year) + 1 AS next_year,
    regr_intercept(flow, year) + slope * next_year AS projected_flow
FROM (
    SELECT borough, year, avg(all_motor_vehicles) AS flow
    FROM stg_traffic_counts
    WHERE borough IS NOT NULL AND year IS NOT NULL AND all_motor_vehicles IS NOT NULL
    GROUP BY borough, year
)
GROUP BY borough
HAVING count(*) >= 3
