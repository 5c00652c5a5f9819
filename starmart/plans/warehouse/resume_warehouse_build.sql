-- uses: build_warehouse
SELECT table_name,
       list_position(['dim_regions', 'dim_weather', 'dim_road', 'dim_directions', 'dim_time', 'fact'],
                     table_name)::INT AS load_order,
       CASE WHEN load_order < 4 THEN 'kept' ELSE 'loaded' END AS action,
       row_count
FROM build_warehouse
