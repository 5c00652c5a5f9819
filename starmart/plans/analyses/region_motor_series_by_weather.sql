-- uses: count_rows, areas, weather_periods
WITH used AS (
    SELECT survey_date, coalesce(condition, 'No value') AS condition, flow
    FROM count_rows c
    JOIN areas USING (authority_code)
    LEFT JOIN weather_periods p
           ON p.authority_code = c.authority_code AND from_date <= counted_at AND counted_at < to_date
    WHERE region_name = 'Brenmarch' AND counted_at IS NOT NULL AND flow IS NOT NULL
)
SELECT 'day' AS grain, survey_date AS period_start, condition, sum(flow)::BIGINT AS motor_vehicles
FROM used GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', survey_date)::DATE, condition, sum(flow)::BIGINT FROM used GROUP BY ALL
