-- uses: vehicles_by_region_weather, trucks_by_region_road, vehicles_by_region_direction
SELECT analysis, region_name, series, sum(cell)::BIGINT AS total
FROM (
    SELECT 'weather' AS analysis, region_name, series, cell
    FROM vehicles_by_region_weather UNPIVOT (cell FOR series IN (COLUMNS(* EXCLUDE (particular_month, region_name))))
    UNION ALL
    SELECT 'road', region_name, series, cell
    FROM trucks_by_region_road UNPIVOT (cell FOR series IN (COLUMNS(* EXCLUDE (particular_month, region_name))))
    UNION ALL
    SELECT 'direction', region_name, series, cell
    FROM vehicles_by_region_direction UNPIVOT (cell FOR series IN (COLUMNS(* EXCLUDE (hour, region_name))))
)
GROUP BY ALL
