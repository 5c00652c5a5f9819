-- uses: count_rows
SELECT *, row_number() OVER (ORDER BY road_category NULLS FIRST, road_type NULLS FIRST)::INT AS road_id
FROM (SELECT DISTINCT road_category, road_type FROM count_rows)
