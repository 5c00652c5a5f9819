-- uses: count_rows
SELECT grouping(year) = 0 AS by_year, grouping(road_category) = 0 AS by_category,
       grouping(direction_of_travel) = 0 AS by_direction, year, road_category, direction_of_travel,
       sum(all_hgvs)::BIGINT AS trucks, sum(flow)::BIGINT AS motor_vehicles,
       trucks / nullif(motor_vehicles, 0) AS truck_share, count(DISTINCT count_point_id) AS count_points
FROM count_rows
WHERE year IS NOT NULL AND flow IS NOT NULL AND all_hgvs IS NOT NULL
GROUP BY CUBE (year, road_category, direction_of_travel)
HAVING count(*) > 0
