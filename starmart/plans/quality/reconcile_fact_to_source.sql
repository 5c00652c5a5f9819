-- uses: keyed_counts, areas, load_dim_road, fact_pairings, star_rows
WITH kept AS (
    SELECT * FROM keyed_counts JOIN areas USING (authority_code)
    WHERE road_category IS NOT NULL AND direction_of_travel IS NOT NULL AND timestamp_id IS NOT NULL
)
SELECT region_name, year, kept_rows, road_pairings, all_pairings, foreign_pairings, source_motor, fact_motor
FROM (SELECT region_name, year, count(*) AS kept_rows, coalesce(trunc(sum(loose[7])), 0)::BIGINT AS source_motor
      FROM kept GROUP BY ALL)
JOIN (SELECT region_name, year, count(*) AS road_pairings
      FROM kept JOIN load_dim_road USING (road_category) GROUP BY ALL) USING (region_name, year)
JOIN (SELECT region_name, year, count(*) AS all_pairings,
             count(*) FILTER (reporting_authority <> region_auth_id) AS foreign_pairings
      FROM fact_pairings GROUP BY ALL) USING (region_name, year)
JOIN (SELECT region_name, year, coalesce(sum(sum_all_motor_vehicles), 0)::BIGINT AS fact_motor
      FROM star_rows GROUP BY ALL) USING (region_name, year)
