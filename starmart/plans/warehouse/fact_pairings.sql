-- Every pairing of a count row with a road row of its category and a weather row that ends in its hour.
-- uses: keyed_counts, areas, load_dim_road, weather_rows
SELECT a.region_auth_id, a.region_name, c.year, r.road_category, r.road_type, w.weather_id,
       w.reporting_authority, c.direction_of_travel, c.timestamp_id, c.loose
FROM keyed_counts c
JOIN areas a USING (authority_code)
JOIN load_dim_road r ON r.road_category = c.road_category
LEFT JOIN weather_rows w ON w.to_date::DATE = c.survey_date AND hour(w.to_date) = c.hour
WHERE c.direction_of_travel IS NOT NULL AND c.timestamp_id IS NOT NULL
