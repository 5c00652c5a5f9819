-- uses: count_rows, weather_periods
SELECT count_point_id, direction_of_travel, c.authority_code, counted_at, line_id, condition
FROM count_rows c
LEFT JOIN weather_periods p
       ON p.authority_code = c.authority_code AND from_date <= counted_at AND counted_at < to_date
WHERE c.authority_code IS NOT NULL AND counted_at IS NOT NULL
