-- uses: load_dim_regions, load_dim_weather, load_dim_road, load_dim_directions, load_dim_time, load_fact
WITH held AS (
    SELECT 'dim_regions' AS table_name, region_auth_id::VARCHAR AS id FROM load_dim_regions
    UNION ALL SELECT 'dim_weather', weather_id FROM load_dim_weather
    UNION ALL SELECT 'dim_road', road_id::VARCHAR FROM load_dim_road
    UNION ALL SELECT 'dim_directions', direction_id::VARCHAR FROM load_dim_directions
    UNION ALL SELECT 'dim_time', timestamp_id::VARCHAR FROM load_dim_time
), used AS (
    SELECT * FROM (
        SELECT region_auth_id::VARCHAR AS dim_regions, weather_id AS dim_weather, road_id::VARCHAR AS dim_road,
               direction_id::VARCHAR AS dim_directions, timestamp_id::VARCHAR AS dim_time
        FROM load_fact f
        JOIN load_dim_directions USING (direction_of_travel)
        JOIN load_dim_road r ON r.road_category = f.road_category AND r.road_type IS NOT DISTINCT FROM f.road_type
    ) UNPIVOT (id FOR table_name IN (COLUMNS(*)))
)
SELECT table_name, coalesce(COLUMNS(* EXCLUDE (table_name)), 0)
FROM (SELECT unnest(['dim_regions', 'dim_weather', 'dim_road', 'dim_directions', 'dim_time']) AS table_name)
LEFT JOIN (SELECT table_name, count(*) AS row_count, count(*) - count(id) AS null_id_rows
           FROM held GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, count(id) AS repeated_ids
           FROM (SELECT * FROM held GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS unused_rows
           FROM held ANTI JOIN used USING (table_name, id) GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS orphan_facts
           FROM used ANTI JOIN held USING (table_name, id) GROUP BY ALL) USING (table_name)
