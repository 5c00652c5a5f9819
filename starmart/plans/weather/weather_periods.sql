-- uses: sound_reports
SELECT line_id, authority_code, reported_at, condition,
       coalesce((day_before + ((report_date - day_before) // 2)::INT)::TIMESTAMP, reported_at) AS from_date,
       coalesce((report_date + ((day_after - report_date) // 2)::INT)::TIMESTAMP, reported_at) AS to_date
FROM (
    SELECT *, lag(report_date) OVER in_order AS day_before, lead(report_date) OVER in_order AS day_after
    FROM sound_reports
    WINDOW in_order AS (PARTITION BY authority_code ORDER BY reported_at, condition, line_id)
)
