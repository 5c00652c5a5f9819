-- uses: count_rows, sound_reports
SELECT c.authority_code, counted_at, line_id, reported_at, condition,
       date_diff('minute', reported_at, counted_at)::INT AS age_minutes
FROM (SELECT DISTINCT authority_code, counted_at FROM count_rows) c
LEFT JOIN sound_reports r
       ON r.authority_code = c.authority_code AND reported_at BETWEEN counted_at - INTERVAL 24 HOUR AND counted_at
WHERE c.authority_code IS NOT NULL AND counted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.authority_code, counted_at ORDER BY reported_at DESC, line_id DESC) = 1
