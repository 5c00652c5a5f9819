-- uses: count_rows
SELECT row_number() OVER (ORDER BY count_point_id) AS point_key, count_point_id, count(*) AS count_rows,
       count(DISTINCT survey_date) AS survey_days, min(survey_date) AS first_date, max(survey_date) AS last_date
FROM count_rows
WHERE count_point_id IS NOT NULL
GROUP BY count_point_id
