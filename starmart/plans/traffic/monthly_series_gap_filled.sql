-- uses: count_rows
WITH used AS (
    SELECT authority_code, date_trunc('month', survey_date)::DATE AS month_start, flow
    FROM count_rows JOIN local_authorities ON authority_code = local_authority_ons_code
    WHERE survey_date IS NOT NULL AND flow IS NOT NULL
), grid AS (
    SELECT local_authority_ons_code AS authority_code,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM used))::DATE
               AS month_start
    FROM local_authorities
)
SELECT *,
       (sum(motor_vehicles) OVER (PARTITION BY authority_code, year(month_start) ORDER BY month_start))::BIGINT
           AS year_to_date,
       lag(motor_vehicles, 12) OVER (PARTITION BY authority_code ORDER BY month_start) AS year_before
FROM (
    SELECT authority_code, month_start, count(flow) AS count_rows, coalesce(sum(flow), 0)::BIGINT AS motor_vehicles
    FROM grid LEFT JOIN used USING (authority_code, month_start)
    GROUP BY ALL
)
