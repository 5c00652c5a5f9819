-- uses: count_rows
SELECT road_category, road_type,
       row_number() OVER (ORDER BY min(delivered_on), road_category NULLS FIRST, road_type NULLS FIRST)::INT
           AS road_id,
       min(delivered_on) AS first_delivered_on, first_delivered_on >= DATE '2014-01-01' AS added
FROM count_rows
GROUP BY road_category, road_type
