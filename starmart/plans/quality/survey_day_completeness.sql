-- uses: count_rows
SELECT count_point_id, direction_of_travel, survey_date, len(hours)::INT AS hours_present,
       coalesce(array_to_string(list_filter(range(7, 19), lambda h: NOT list_contains(hours, h)), ','), '')
           AS missing_hours,
       n - len(hours) AS surplus_rows
FROM (
    SELECT count_point_id, direction_of_travel, survey_date, list(DISTINCT hour) AS hours, count(*) AS n
    FROM count_rows
    WHERE COLUMNS(['count_point_id', 'direction_of_travel', 'survey_date']) IS NOT NULL AND hour BETWEEN 7 AND 18
    GROUP BY ALL
)
WHERE len(hours) < 12 OR n > len(hours)
