-- uses: vehicles_by_region_weather
SELECT * FROM vehicles_by_region_weather WHERE particular_month = '2006-4'
