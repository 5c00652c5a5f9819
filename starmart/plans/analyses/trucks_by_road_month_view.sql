-- uses: trucks_by_region_road
SELECT * FROM trucks_by_region_road WHERE particular_month = '2011-10'
