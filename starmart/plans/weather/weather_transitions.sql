-- uses: daily_conditions
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_condition) AS probability
FROM (
    SELECT today.condition AS from_condition, tomorrow.condition AS to_condition, count(*) AS transitions
    FROM daily_conditions today
    JOIN daily_conditions tomorrow
      ON tomorrow.authority_code = today.authority_code AND tomorrow.report_date = today.report_date + 1
    GROUP BY ALL
)
