-- The strictly read measures per authority, road, direction and hour, over all deliveries.
-- uses: count_rows, areas
SELECT authority_code, road_category, road_type, direction_of_travel, counted_at,
       count(*) AS count_rows,
       sum(pedal_cycles)::BIGINT AS sum_pedal_cycles,
       sum(two_wheeled_motor_vehicles)::BIGINT AS sum_two_wheeled_motor_vehicles,
       sum(cars_and_taxis)::BIGINT AS sum_cars_and_taxis,
       sum(buses_and_coaches)::BIGINT AS sum_buses_and_coaches,
       sum(lgvs)::BIGINT AS sum_lgvs,
       sum(all_hgvs)::BIGINT AS sum_hgvs,
       sum(flow)::BIGINT AS sum_all_motor_vehicles,
       min(delivered_on) AS first_delivery,
       max(delivered_on) AS last_delivery
FROM count_rows JOIN areas USING (authority_code)
WHERE counted_at IS NOT NULL AND road_category IS NOT NULL AND direction_of_travel IS NOT NULL
GROUP BY ALL
