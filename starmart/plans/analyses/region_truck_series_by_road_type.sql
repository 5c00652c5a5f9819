-- uses: count_rows, areas
WITH used AS (
    SELECT * FROM count_rows JOIN areas USING (authority_code)
    WHERE region_name = 'Brenmarch' AND survey_date IS NOT NULL AND all_hgvs IS NOT NULL
)
SELECT 'day' AS grain, survey_date AS period_start, road_type, sum(all_hgvs)::BIGINT AS trucks
FROM used GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', survey_date)::DATE, road_type, sum(all_hgvs)::BIGINT FROM used GROUP BY ALL
