-- uses: count_rows
SELECT authority_code, survey_date,
       count(*) FILTER (NOT is_late) AS on_time_rows,
       coalesce(sum(flow) FILTER (NOT is_late), 0)::BIGINT AS on_time_vehicles,
       count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(flow) FILTER (is_late), 0)::BIGINT AS late_vehicles
FROM (SELECT *, delivered_on - survey_date > 60 AS is_late FROM count_rows)
WHERE authority_code IS NOT NULL AND survey_date IS NOT NULL AND flow IS NOT NULL
GROUP BY ALL
