-- uses: count_rows
SELECT *, row_number() OVER (ORDER BY direction_of_travel NULLS FIRST)::INT AS direction_id
FROM (SELECT DISTINCT direction_of_travel FROM count_rows)
