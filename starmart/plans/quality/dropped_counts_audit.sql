-- uses: keyed_counts, areas
SELECT c.authority_code, count(*) AS count_rows,
       count(*) FILTER (a.authority_code IS NULL) AS no_region,
       count(*) FILTER (road_category IS NULL) AS no_road,
       count(*) FILTER (direction_of_travel IS NULL) AS no_direction,
       count(*) FILTER (timestamp_id IS NULL) AS no_time,
       count(*) FILTER (a.authority_code IS NULL OR road_category IS NULL OR direction_of_travel IS NULL
                        OR timestamp_id IS NULL) AS dropped_rows
FROM keyed_counts c LEFT JOIN areas a ON a.authority_code = c.authority_code
GROUP BY ALL
