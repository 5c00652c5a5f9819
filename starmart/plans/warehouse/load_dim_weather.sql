-- uses: weather_rows
SELECT weather_id, condition, from_date, to_date FROM weather_rows
