-- uses: count_rows, daily_conditions
WITH used AS (
    SELECT count_point_id, hour, condition, pedal_cycles, all_hgvs, flow AS all_motor_vehicles
    FROM count_rows c
    JOIN daily_conditions d ON d.authority_code = c.authority_code AND report_date = survey_date
    WHERE count_point_id IS NOT NULL AND counted_at IS NOT NULL
)
SELECT measure, condition, count(*) AS count_rows, sum(value)::BIGINT AS observed, sum(usual) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(value) OVER (PARTITION BY measure, count_point_id, hour) AS usual
    FROM used UNPIVOT (value FOR measure IN (pedal_cycles, all_hgvs, all_motor_vehicles))
)
GROUP BY measure, condition
