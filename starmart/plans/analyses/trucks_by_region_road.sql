-- uses: star_rows
SELECT particular_month, region_name, coalesce(COLUMNS(* EXCLUDE (particular_month, region_name)), 0)::BIGINT
FROM (
    SELECT particular_month, region_name,
           sum(sum_hgvs) FILTER (road_category = 'MB') AS mb,
           sum(sum_hgvs) FILTER (road_category = 'MCU') AS mcu,
           sum(sum_hgvs) FILTER (road_category = 'PA') AS pa,
           sum(sum_hgvs) FILTER (road_category = 'PM') AS pm,
           sum(sum_hgvs) FILTER (road_category = 'TA') AS ta,
           sum(sum_hgvs) FILTER (road_category = 'TM') AS tm,
           sum(sum_hgvs) FILTER (road_category NOT IN ('MB', 'MCU', 'PA', 'PM', 'TA', 'TM')) AS other_category
    FROM star_rows
    GROUP BY ALL
)
