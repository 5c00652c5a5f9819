-- uses: vehicles_by_region_direction
SELECT * FROM vehicles_by_region_direction
ORDER BY hour, region_name
LIMIT 100
