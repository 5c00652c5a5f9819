-- uses: count_rows, areas
SELECT hour, region_name, coalesce(COLUMNS(* EXCLUDE (hour, region_name)), 0)::BIGINT
FROM (
    SELECT hour, region_name,
           sum(vehicles) FILTER (direction_letter = 'N') AS north,
           sum(vehicles) FILTER (direction_letter = 'S') AS south,
           sum(vehicles) FILTER (direction_letter = 'E') AS east,
           sum(vehicles) FILTER (direction_letter = 'W') AS west,
           sum(vehicles) FILTER (direction_letter = 'C') AS combined,
           sum(vehicles) FILTER (direction_letter = 'J') AS junction,
           sum(vehicles) FILTER (direction_letter IS NULL) AS other_direction
    FROM (SELECT *, coalesce(flow, 0) + coalesce(pedal_cycles, 0) AS vehicles FROM count_rows)
    JOIN areas USING (authority_code)
    WHERE hour IS NOT NULL
    GROUP BY ALL
)
