-- uses: count_rows
SELECT delivered_on, count(*) FILTER (change IS NULL) AS new_readings,
       count(*) FILTER (change = 0) AS repeated_readings, count(*) FILTER (change <> 0) AS corrected_readings,
       coalesce(sum(change), 0)::BIGINT AS motor_change
FROM (
    SELECT delivered_on, max(flow) - lag(max(flow)) OVER reading AS change
    FROM count_rows
    WHERE COLUMNS(['count_point_id', 'direction_of_travel', 'counted_at', 'flow']) IS NOT NULL
    GROUP BY count_point_id, direction_of_travel, counted_at, delivered_on
    WINDOW reading AS (PARTITION BY count_point_id, direction_of_travel, counted_at ORDER BY delivered_on)
)
GROUP BY delivered_on
