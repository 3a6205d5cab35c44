-- uses: dashboard_ranking_table
SELECT * EXCLUDE (year, sort_by, direction, page)
FROM dashboard_ranking_table
WHERE year = 2025 AND sort_by = 'total_motor_vehicles' AND direction = 'desc' AND page = 1
