-- uses: vehicles_by_region_direction
SELECT * FROM vehicles_by_region_direction WHERE hour = 17
