-- uses: count_rows
SELECT count_point_id, direction_of_travel, counted_at, flow AS all_motor_vehicles, all_hgvs, pedal_cycles,
       delivered_on, min(delivered_on) OVER reading AS first_delivered_on
FROM count_rows
WHERE count_point_id IS NOT NULL AND direction_of_travel IS NOT NULL AND counted_at IS NOT NULL
WINDOW reading AS (PARTITION BY count_point_id, direction_of_travel, counted_at)
QUALIFY row_number() OVER (
    reading ORDER BY delivered_on DESC, flow DESC NULLS LAST, all_hgvs DESC NULLS LAST, pedal_cycles DESC NULLS LAST
) = 1
