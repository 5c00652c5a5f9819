-- uses: weather_periods
SELECT row_number() OVER (ORDER BY reported_at, condition, line_id) AS position,
       line_id, reported_at, condition, from_date, to_date
FROM weather_periods JOIN local_authorities ON authority_code = local_authority_ons_code
WHERE local_authority_id = '1'
ORDER BY position
