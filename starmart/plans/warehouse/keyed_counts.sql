-- Every count row with its time id.
-- uses: count_rows
SELECT *, (strftime(survey_date, '%Y%m%d') || hour_digits)::BIGINT AS timestamp_id
FROM count_rows
