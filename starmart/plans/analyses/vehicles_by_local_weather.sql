-- uses: load_fact_local_weather, areas
WITH cells AS (
    SELECT year(counted_at) || '-' || month(counted_at) AS particular_month, region_name,
           coalesce(condition, 'No value') AS condition, sum(sum_all_vehicles) AS vehicles
    FROM load_fact_local_weather JOIN areas USING (authority_code)
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT condition) FROM cells)) AS condition
    FROM (SELECT DISTINCT particular_month, region_name FROM cells)
)
SELECT particular_month, region_name, condition, coalesce(vehicles, 0)::BIGINT AS vehicles
FROM grid LEFT JOIN cells USING (particular_month, region_name, condition)
