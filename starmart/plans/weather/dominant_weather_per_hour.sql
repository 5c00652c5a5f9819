-- uses: load_dim_weather
SELECT weather_id,
       first(choice ORDER BY choice IS NULL, n DESC, choice) AS condition,
       coalesce(max(n) FILTER (choice IS NOT NULL), 0) AS votes,
       count(choice) AS distinct_conditions,
       sum(n)::BIGINT AS reports
FROM (SELECT weather_id, nullif(condition, '') AS choice, count(*) AS n FROM load_dim_weather GROUP BY ALL)
WHERE weather_id IS NOT NULL
GROUP BY weather_id
