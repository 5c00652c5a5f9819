-- uses: load_dim_regions, load_dim_weather, load_dim_road, load_dim_directions, load_dim_time, load_fact
SELECT 'dim_regions' AS table_name, count(*) AS row_count, NULL::BIGINT AS all_vehicles FROM load_dim_regions
UNION ALL SELECT 'dim_weather', count(*), NULL FROM load_dim_weather
UNION ALL SELECT 'dim_road', count(*), NULL FROM load_dim_road
UNION ALL SELECT 'dim_directions', count(*), NULL FROM load_dim_directions
UNION ALL SELECT 'dim_time', count(*), NULL FROM load_dim_time
UNION ALL SELECT 'fact', count(*), coalesce(sum(sum_all_vehicles), 0)::BIGINT FROM load_fact
