-- uses: count_rows, areas
WITH levels AS (
    SELECT 3 - grouping(year) - grouping(region_name) - grouping(authority_code) AS depth,
           year, region_name, authority_code, count(*) AS n, sum(flow)::BIGINT AS motor_vehicles
    FROM count_rows JOIN areas USING (authority_code)
    WHERE year IS NOT NULL AND flow IS NOT NULL
    GROUP BY ROLLUP (year, region_name, authority_code)
    HAVING count(*) > 0
)
SELECT ['total', 'year', 'region', 'authority'][c.depth + 1] AS level, c.year, c.region_name, c.authority_code,
       c.n AS count_rows, c.motor_vehicles, c.motor_vehicles / nullif(p.motor_vehicles, 0) AS share_of_parent
FROM levels c
LEFT JOIN levels p
       ON p.depth = c.depth - 1 AND (p.depth < 1 OR p.year = c.year) AND (p.depth < 2 OR p.region_name = c.region_name)
