-- uses: sound_reports
WITH bad AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY authority_code ORDER BY reported_at) + INTERVAL 6 HOUR
                  AS follows_pause
    FROM sound_reports
    WHERE regexp_matches(condition, '^([Rr][Aa][Ii][Nn]|[Ss][Nn][Oo][Ww]|[Ff][Oo][Gg])')
)
SELECT authority_code, min(reported_at) AS first_at, max(reported_at) AS last_at, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY authority_code ORDER BY reported_at) AS episode
    FROM bad
)
GROUP BY authority_code, episode
