-- uses: count_rows
SELECT road_category, hour, n AS count_rows, flows[(50 * n + 99) // 100] AS p50, flows[(85 * n + 99) // 100] AS p85,
       flows[(99 * n + 99) // 100] AS p99, flows[n] AS max_flow
FROM (
    SELECT road_category, hour, count(*) AS n, list(flow ORDER BY flow) AS flows
    FROM count_rows
    WHERE hour IS NOT NULL AND flow IS NOT NULL
    GROUP BY ALL
)
