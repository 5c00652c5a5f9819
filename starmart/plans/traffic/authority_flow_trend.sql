-- uses: count_rows
SELECT authority_code, road_category, count(*) AS count_rows, count(DISTINCT survey_date) AS dates_counted,
       regr_slope(flow, (survey_date - DATE '2010-01-01') / 365.25) AS slope_per_year,
       regr_intercept(flow, (survey_date - DATE '2010-01-01') / 365.25) AS flow_at_2010
FROM count_rows
WHERE COLUMNS(['authority_code', 'road_category', 'survey_date', 'flow']) IS NOT NULL
GROUP BY authority_code, road_category
HAVING dates_counted > 1
