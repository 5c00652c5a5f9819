-- uses: count_rows, areas
SELECT row_number() OVER (ORDER BY motor_vehicles DESC, counted_at, authority_code)::INT AS place, *
FROM (
    SELECT authority_code, local_authority_name, region_name, counted_at, count(*) AS count_rows,
           sum(flow)::BIGINT AS motor_vehicles
    FROM count_rows JOIN areas USING (authority_code)
    WHERE counted_at IS NOT NULL AND flow IS NOT NULL
    GROUP BY ALL
)
ORDER BY place
LIMIT 100
