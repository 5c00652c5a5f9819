-- uses: count_rows
SELECT count_point_id, direction_of_travel, counted_at, delivered_on, flow AS stated_total,
       two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs AS class_total,
       stated_total - class_total AS difference
FROM count_rows
WHERE difference <> 0
