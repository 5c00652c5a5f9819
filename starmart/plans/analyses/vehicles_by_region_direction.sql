-- uses: star_rows
SELECT hour, region_name, coalesce(COLUMNS(* EXCLUDE (hour, region_name)), 0)::BIGINT
FROM (
    SELECT hour, region_name,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'C') AS upper_c,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'E') AS upper_e,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'J') AS upper_j,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'N') AS upper_n,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'S') AS upper_s,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'W') AS upper_w,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'e') AS lower_e,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'n') AS lower_n,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 's') AS lower_s,
           sum(sum_all_vehicles) FILTER (direction_of_travel = 'w') AS lower_w,
           sum(sum_all_vehicles) FILTER (NOT regexp_full_match(direction_of_travel, '[CEJNSWensw]'))
               AS other_direction
    FROM star_rows
    GROUP BY ALL
)
