-- uses: hourly_totals, weather_periods
SELECT t.authority_code, road_category, road_type, direction_of_travel, counted_at, condition, t.count_rows,
       COLUMNS('^sum_'), sum_all_motor_vehicles + sum_pedal_cycles AS sum_all_vehicles
FROM hourly_totals t
LEFT JOIN weather_periods p
       ON p.authority_code = t.authority_code AND from_date <= counted_at AND counted_at < to_date
