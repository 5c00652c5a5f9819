-- uses: load_fact_local_weather, areas
SELECT year(counted_at)::INT AS year, region_name, count(*) AS fact_rows,
       count(DISTINCT authority_code) AS authorities, count(DISTINCT condition) AS conditions,
       coalesce(sum(sum_all_vehicles), 0)::BIGINT AS all_vehicles
FROM load_fact_local_weather JOIN areas USING (authority_code)
GROUP BY ALL
