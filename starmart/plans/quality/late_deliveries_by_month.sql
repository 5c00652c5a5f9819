-- uses: count_rows
SELECT month_start, n AS count_rows, late_rows, last_delivered_on,
       delays[(50 * n + 99) // 100] AS median_delay_days, delays[(99 * n + 99) // 100] AS p99_delay_days
FROM (
    SELECT date_trunc('month', survey_date)::DATE AS month_start, count(*) AS n,
           count(*) FILTER (delay > 60) AS late_rows, max(delivered_on) AS last_delivered_on,
           list(delay ORDER BY delay) AS delays
    FROM (SELECT *, (delivered_on - survey_date)::INT AS delay FROM count_rows)
    WHERE survey_date IS NOT NULL
    GROUP BY ALL
)
