-- uses: count_rows, areas
SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN survey_date IS NULL THEN 'date' END,
           CASE WHEN hour IS NULL THEN 'hour' END,
           CASE WHEN a.authority_code IS NULL THEN 'region' END,
           CASE WHEN direction_letter IS NULL THEN 'direction' END,
           CASE WHEN road_category IS NULL OR road_type IS NULL THEN 'road' END,
           CASE WHEN list_count(strict) < 7 THEN 'measure' END), ''), 'ok') AS verdict,
       count(*) AS count_rows, coalesce(sum(flow), 0)::BIGINT AS motor_vehicles
FROM count_rows c LEFT JOIN areas a ON a.authority_code = c.authority_code
GROUP BY ALL
