-- uses: count_rows, areas
SELECT *, vehicles / nullif(sum(vehicles) OVER (PARTITION BY region_name, year), 0) AS share
FROM (
    SELECT region_name, year, vehicle_class, sum(value)::BIGINT AS vehicles
    FROM (SELECT * FROM count_rows JOIN areas USING (authority_code)
          WHERE year IS NOT NULL AND list_count(strict[1:6]) = 6)
    UNPIVOT (value FOR vehicle_class IN (
        pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs, all_hgvs))
    GROUP BY ALL
)
