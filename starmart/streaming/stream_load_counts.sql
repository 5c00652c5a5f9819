-- uses: count_rows, areas
SELECT delivered_on, count(*) FILTER (is_sound) AS accepted_rows, count(*) FILTER (NOT is_sound) AS quarantined_rows,
       coalesce(sum(flow) FILTER (is_sound), 0)::BIGINT AS motor_vehicles
FROM (
    SELECT c.*, a.authority_code IS NOT NULL AND counted_at IS NOT NULL AS is_sound
    FROM count_rows c LEFT JOIN areas a ON a.authority_code = c.authority_code
)
GROUP BY ALL
