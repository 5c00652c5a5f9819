-- The mean flow of each count point per region and year.
-- uses: count_rows, areas
SELECT region_name, year, count_point_id, count(*) AS n, sum(flow)::DOUBLE / count(*) AS mean_flow
FROM count_rows JOIN areas USING (authority_code)
WHERE count_point_id IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL
GROUP BY ALL
