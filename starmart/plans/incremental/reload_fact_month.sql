-- uses: count_rows
SELECT authority_code, survey_date, count(*) AS count_rows, sum(flow)::BIGINT AS motor_vehicles,
       strftime(survey_date, '%Y-%m') = '2011-10' AS reloaded
FROM count_rows
WHERE authority_code IS NOT NULL AND survey_date IS NOT NULL AND flow IS NOT NULL
      AND (delivered_on < DATE '2014-01-01' OR reloaded)
GROUP BY authority_code, survey_date
