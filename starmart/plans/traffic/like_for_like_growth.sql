-- uses: point_levels
SELECT *, 100 * product(coalesce(growth_ratio, 1)) OVER (PARTITION BY region_name ORDER BY year) AS chained_index
FROM (
    SELECT now.region_name, now.year, count(*) AS matched_points,
           sum(now.mean_flow) / nullif(sum(earlier.mean_flow), 0) AS growth_ratio
    FROM point_levels now
    JOIN point_levels earlier
      ON earlier.region_name = now.region_name AND earlier.count_point_id = now.count_point_id
         AND earlier.year = now.year - 1
    GROUP BY ALL
)
