-- uses: trucks_by_region_road
SELECT * FROM trucks_by_region_road
ORDER BY string_split(particular_month, '-')::INT[], region_name
LIMIT 100
