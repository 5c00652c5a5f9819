-- uses: count_rows, sound_reports
SELECT traffic.*, coalesce(reports, 0) AS reports, condition
FROM (
    SELECT authority_code, counted_at, count(*) AS count_rows, sum(flow)::BIGINT AS motor_vehicles
    FROM count_rows
    WHERE authority_code IS NOT NULL AND counted_at IS NOT NULL AND flow IS NOT NULL
    GROUP BY ALL
) traffic
LEFT JOIN (
    SELECT authority_code, date_trunc('hour', reported_at) AS counted_at, count(*) AS reports,
           first(condition ORDER BY reported_at DESC, line_id DESC) AS condition
    FROM sound_reports
    GROUP BY ALL
) USING (authority_code, counted_at)
