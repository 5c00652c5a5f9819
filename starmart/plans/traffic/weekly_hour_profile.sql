-- uses: count_rows
SELECT road_category, weekday, hour, count(*) AS count_rows, avg(flow) AS mean_flow, stddev_samp(flow) AS sd_flow,
       mean_flow / nullif(category_mean, 0) AS relative_flow
FROM (
    SELECT *, isodow(survey_date)::INT AS weekday, avg(flow) OVER (PARTITION BY road_category) AS category_mean
    FROM count_rows
    WHERE counted_at IS NOT NULL AND flow IS NOT NULL
)
GROUP BY road_category, weekday, hour, category_mean
