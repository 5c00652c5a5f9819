-- uses: vehicles_by_region_weather
SELECT * FROM vehicles_by_region_weather
ORDER BY string_split(particular_month, '-')::INT[], region_name
LIMIT 100
