-- uses: judged_landing_lines
SELECT file_name, f[1] AS count_point_id, f[2] AS direction_of_travel, f[3] AS count_date, f[4] AS hour,
       f[5] AS local_authority_ons_code, f[6] AS road_name, f[7] AS road_category, f[8] AS road_type,
       f[9] AS pedal_cycles, f[10] AS two_wheeled_motor_vehicles, f[11] AS cars_and_taxis,
       f[12] AS buses_and_coaches, f[13] AS lgvs, f[14] AS all_hgvs, f[15] AS all_motor_vehicles
FROM (SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS f FROM judged_landing_lines)
WHERE status = 'accepted' AND NOT is_header AND line_text <> '' AND fields IS NOT NULL
