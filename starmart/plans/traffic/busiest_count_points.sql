-- uses: point_levels
SELECT region_name, year,
       row_number() OVER (PARTITION BY region_name, year ORDER BY mean_flow DESC, count_point_id)::INT AS place,
       count_point_id, n AS count_rows, mean_flow
FROM point_levels
QUALIFY place <= 10
