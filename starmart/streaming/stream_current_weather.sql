-- uses: sound_reports
SELECT authority_code, line_id, reported_at, condition, count(*) OVER (PARTITION BY authority_code) AS reports
FROM sound_reports
QUALIFY row_number() OVER (PARTITION BY authority_code ORDER BY reported_at DESC, line_id DESC) = 1
