-- uses: sound_reports
SELECT authority_code, spell_no, condition, min(reported_at) AS first_at, max(reported_at) AS last_at,
       count(*) AS reports
FROM (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY authority_code ORDER BY reported_at, condition, line_id))::BIGINT
                  AS spell_no
    FROM (
        SELECT *, condition IS DISTINCT FROM
                  lag(condition) OVER (PARTITION BY authority_code ORDER BY reported_at, condition, line_id) AS starts
        FROM sound_reports
    )
)
GROUP BY ALL
