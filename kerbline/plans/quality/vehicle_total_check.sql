-- uses: stg_traffic_counts
SELECT *, stated - summed AS difference
FROM (
    SELECT count_point_id, year, 'all_hgvs' AS total_column, all_hgvs AS stated,
        hgvs_2_rigid_axle + hgvs_3_rigid_axle + hgvs_4_or_more_rigid_axle + hgvs_3_or_4_articulated_axle
            + hgvs_5_articulated_axle + hgvs_6_articulated_axle AS summed
    FROM stg_traffic_counts
    UNION ALL
    SELECT count_point_id, year, 'all_motor_vehicles', all_motor_vehicles,
        two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs
    FROM stg_traffic_counts
)
WHERE abs(stated - summed) > 3
