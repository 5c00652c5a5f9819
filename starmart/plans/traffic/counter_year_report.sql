WITH hours AS (
    SELECT count_point_id, year(count_date)::INTEGER AS year, hour, count_date + to_hours(hour) AS moment,
           max(all_motor_vehicles)::BIGINT AS value
    FROM counter_hours
    WHERE count_point_id IS NOT NULL AND count_date IS NOT NULL AND hour BETWEEN 0 AND 23 AND all_motor_vehicles >= 0
    GROUP BY ALL
), placed AS (
    SELECT *,
           date_diff('hour', coalesce(lag(moment) OVER in_time + INTERVAL 1 HOUR, make_date(year, 1, 1)), moment) AS before,
           date_diff('hour', moment, coalesce(lead(moment) OVER in_time, make_date(year + 1, 1, 1))) - 1 AS after,
           row_number() OVER (PARTITION BY count_point_id, year ORDER BY value DESC, moment) AS place
    FROM hours
    WINDOW in_time AS (PARTITION BY count_point_id, year ORDER BY moment)
)
SELECT count_point_id, year, count(*)::INTEGER AS hours_counted, max(greatest(before, after))::INTEGER AS longest_outage,
       CASE WHEN count(*) >= 7000 THEN 24 * avg(value) END AS measured_flow,
       coalesce(sum(value) FILTER (hour NOT BETWEEN 7 AND 18), 0) / nullif(sum(value), 0) AS night_share,
       max(moment) FILTER (place = 30) AS design_hour_at, max(value) FILTER (place = 30) AS design_hour_flow
FROM placed
GROUP BY count_point_id, year
