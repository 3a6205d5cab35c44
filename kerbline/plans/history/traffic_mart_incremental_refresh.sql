WITH staged AS (
    SELECT DISTINCT ON (side, count_point_id, year) *
    FROM (
        SELECT 'old' AS side, * FROM traffic_counts_clean WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        UNION ALL SELECT 'new', * FROM traffic_counts_clean
    )
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
), marts AS (
    SELECT side, local_authority_name AS borough, year, count(*) AS points,
        sum(all_motor_vehicles)::BIGINT AS motor_vehicles,
        [points, motor_vehicles, sum(cars_and_taxis), sum(pedal_cycles), sum(buses_and_coaches), sum(lgvs),
            sum(all_hgvs), sum(two_wheeled_motor_vehicles),
            round(avg(all_motor_vehicles)::DECIMAL(38, 8), 1)::DOUBLE,
            round(avg(pedal_cycles)::DECIMAL(38, 8), 1)::DOUBLE] AS figures
    FROM staged
    WHERE local_authority_name IS NOT NULL
    GROUP BY side, local_authority_name, year
)
SELECT borough, year,
    CASE
        WHEN max(side) = 'new' THEN 'added'
        WHEN min(side) = 'old' THEN 'removed'
        WHEN count(DISTINCT figures) > 1 THEN 'changed'
        ELSE 'same'
    END AS outcome,
    max(points) FILTER (side = 'old') AS old_count_points,
    max(points) FILTER (side = 'new') AS new_count_points,
    max(motor_vehicles) FILTER (side = 'old') AS old_motor_vehicles,
    max(motor_vehicles) FILTER (side = 'new') AS new_motor_vehicles
FROM marts
GROUP BY borough, year
