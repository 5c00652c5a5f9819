-- uses: match_weather_by_period
SELECT authority_code, year(counted_at)::INT AS year, count(*) AS count_rows, count(line_id) AS covered_rows,
       count(line_id) / count(*) AS covered_share
FROM match_weather_by_period
GROUP BY ALL
