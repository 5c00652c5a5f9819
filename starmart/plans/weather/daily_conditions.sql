-- The most reported condition of each code and date.
-- uses: sound_reports
SELECT authority_code, report_date, condition
FROM sound_reports
GROUP BY authority_code, report_date, condition
QUALIFY row_number() OVER (PARTITION BY authority_code, report_date ORDER BY count(*) DESC, condition) = 1
