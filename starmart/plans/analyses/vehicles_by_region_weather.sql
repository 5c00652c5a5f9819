-- uses: star_rows, load_dim_weather
SELECT particular_month, region_name, coalesce(COLUMNS(* EXCLUDE (particular_month, region_name)), 0)::BIGINT
FROM (
    SELECT particular_month, region_name,
           sum(sum_all_vehicles) FILTER (condition = 'Dry calm') AS dry_calm,
           sum(sum_all_vehicles) FILTER (condition = 'Dry windy') AS dry_windy,
           sum(sum_all_vehicles) FILTER (condition = 'Fog') AS fog,
           sum(sum_all_vehicles) FILTER (condition = 'Not observed') AS not_observed,
           sum(sum_all_vehicles) FILTER (condition = 'Rain calm') AS rain_calm,
           sum(sum_all_vehicles) FILTER (condition = 'Rain windy') AS rain_windy,
           sum(sum_all_vehicles) FILTER (condition = 'Snow calm') AS snow_calm,
           sum(sum_all_vehicles) FILTER (condition = 'Snow windy') AS snow_windy,
           sum(sum_all_vehicles) FILTER (condition IS NULL OR condition = 'No value') AS no_value,
           sum(sum_all_vehicles) FILTER (condition NOT IN (
               'Dry calm', 'Dry windy', 'Fog', 'Not observed', 'Rain calm', 'Rain windy', 'Snow calm',
               'Snow windy', 'No value')) AS other_condition
    FROM star_rows JOIN load_dim_weather USING (weather_id)
    GROUP BY ALL
)
