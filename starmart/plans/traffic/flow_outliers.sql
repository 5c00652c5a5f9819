-- uses: count_rows
SELECT count_point_id, direction_of_travel, counted_at, flow, median_flow,
       median(abs(flow - median_flow)) OVER usual AS median_deviation
FROM (
    SELECT *, median(flow) OVER (PARTITION BY count_point_id, direction_of_travel, hour) AS median_flow
    FROM count_rows
    WHERE COLUMNS(['count_point_id', 'direction_of_travel', 'counted_at', 'flow']) IS NOT NULL
)
WINDOW usual AS (PARTITION BY count_point_id, direction_of_travel, hour)
QUALIFY count(*) OVER usual >= 5 AND median_deviation > 0 AND abs(flow - median_flow) > 10 * median_deviation
