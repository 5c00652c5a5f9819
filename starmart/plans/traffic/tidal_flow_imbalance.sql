-- uses: count_rows
WITH paired AS (
    SELECT *, CASE WHEN direction_letter IN ('N', 'S') THEN 'NS' ELSE 'EW' END AS axis,
           direction_letter IN ('N', 'E') AS is_forward
    FROM count_rows
    WHERE count_point_id IS NOT NULL AND counted_at IS NOT NULL AND flow IS NOT NULL
          AND direction_letter IN ('N', 'S', 'E', 'W') AND hour IN (7, 8, 9, 16, 17, 18)
    QUALIFY count(DISTINCT direction_letter) OVER (PARTITION BY count_point_id, axis, counted_at) = 2
)
SELECT count_point_id, axis, count(DISTINCT counted_at) AS paired_hours,
       sum(flow) FILTER (hour < 12 AND is_forward) / sum(flow) FILTER (hour < 12) AS morning_share,
       sum(flow) FILTER (hour > 12 AND is_forward) / sum(flow) FILTER (hour > 12) AS evening_share,
       least(morning_share, evening_share) < 0.5 AND greatest(morning_share, evening_share) > 0.5 AS reverses
FROM paired
GROUP BY count_point_id, axis
HAVING sum(flow) FILTER (hour < 12) > 0 AND sum(flow) FILTER (hour > 12) > 0
