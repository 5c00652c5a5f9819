-- uses: count_rows, sound_reports
WITH steps AS (
    SELECT authority_code, reported_at AS silent_from,
           lead(reported_at) OVER (PARTITION BY authority_code ORDER BY reported_at) AS silent_to
    FROM (SELECT DISTINCT authority_code, reported_at FROM sound_reports)
)
SELECT s.*, date_diff('minute', silent_from, silent_to) AS silent_minutes, count(counted_at) AS count_rows
FROM steps s
LEFT JOIN count_rows c
       ON c.authority_code = s.authority_code AND silent_from < counted_at AND counted_at < silent_to
WHERE silent_to > silent_from + INTERVAL 168 HOUR
GROUP BY ALL
