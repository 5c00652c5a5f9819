-- uses: count_rows
WITH states AS (
    SELECT count_point_id, survey_date, [road_name, road_category, road_type] AS state
    FROM count_rows
    WHERE COLUMNS(['count_point_id', 'survey_date', 'road_name', 'road_category', 'road_type']) IS NOT NULL
    GROUP BY count_point_id, survey_date, state
    QUALIFY row_number() OVER (PARTITION BY count_point_id, survey_date ORDER BY count(*) DESC, state) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY count_point_id ORDER BY survey_date)
)
SELECT count_point_id, (row_number() OVER by_date)::INT AS version,
       state[1] AS road_name, state[2] AS road_category, state[3] AS road_type,
       survey_date AS valid_from, lead(survey_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY count_point_id ORDER BY survey_date)
