-- uses: count_rows
WITH days AS (
    SELECT authority_code, survey_date, count(*) AS n, sum(flow) AS volume
    FROM count_rows WHERE flow IS NOT NULL GROUP BY ALL
)
SELECT d.authority_code, d.survey_date, d.n AS day_rows, d.volume / d.n AS day_mean, count(*)::INT AS trailing_days,
       sum(e.n)::BIGINT AS trailing_rows, sum(e.volume) / sum(e.n) AS trailing_mean
FROM days d
JOIN days e ON e.authority_code = d.authority_code AND e.survey_date BETWEEN d.survey_date - 27 AND d.survey_date
GROUP BY ALL
