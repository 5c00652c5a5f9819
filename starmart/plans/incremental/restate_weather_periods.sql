-- uses: sound_reports, weather_periods
WITH old_periods AS (
    SELECT line_id,
           coalesce((day_before + ((report_date - day_before) // 2)::INT)::TIMESTAMP, reported_at) AS old_from_date,
           coalesce((report_date + ((day_after - report_date) // 2)::INT)::TIMESTAMP, reported_at) AS old_to_date
    FROM (
        SELECT *, lag(report_date) OVER in_order AS day_before, lead(report_date) OVER in_order AS day_after
        FROM sound_reports
        WHERE delivered_on < DATE '2014-01-01'
        WINDOW in_order AS (PARTITION BY authority_code ORDER BY reported_at, condition, line_id)
    )
)
SELECT line_id, CASE WHEN old_from_date IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       authority_code, condition, from_date, to_date, old_from_date, old_to_date
FROM weather_periods LEFT JOIN old_periods USING (line_id)
WHERE from_date IS DISTINCT FROM old_from_date OR to_date IS DISTINCT FROM old_to_date
