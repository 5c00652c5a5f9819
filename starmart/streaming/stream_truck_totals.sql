-- uses: count_rows, areas
SELECT date_trunc('month', survey_date)::DATE AS month_start, region_name, road_category, count(*) AS count_rows,
       sum(all_hgvs)::BIGINT AS trucks, max(delivered_on) AS last_delivered_on
FROM count_rows JOIN areas USING (authority_code)
WHERE survey_date IS NOT NULL AND road_category IS NOT NULL AND all_hgvs IS NOT NULL
GROUP BY ALL
