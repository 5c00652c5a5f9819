-- uses: fact_pairings
SELECT region_auth_id, road_category, road_type, weather_id, direction_of_travel, timestamp_id,
       trunc(sum(loose[1]))::BIGINT AS sum_pedal_cycles,
       trunc(sum(loose[2]))::BIGINT AS sum_two_wheeled_motor_vehicles,
       trunc(sum(loose[3]))::BIGINT AS sum_cars_and_taxis,
       trunc(sum(loose[4]))::BIGINT AS sum_buses_and_coaches,
       trunc(sum(loose[5]))::BIGINT AS sum_lgvs,
       trunc(sum(loose[6]))::BIGINT AS sum_hgvs,
       trunc(sum(loose[7]))::BIGINT AS sum_all_motor_vehicles,
       sum_all_motor_vehicles + sum_pedal_cycles AS sum_all_vehicles
FROM fact_pairings
GROUP BY region_auth_id, road_category, road_type, weather_id, direction_of_travel, timestamp_id
