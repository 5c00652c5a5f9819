-- uses: count_rows
SELECT count_point_id, survey_date, count(*)::INT AS hours_counted, sum(volume)::BIGINT AS day_volume,
       first(hour ORDER BY volume DESC, hour) AS peak_hour, max(volume)::BIGINT AS peak_volume,
       peak_volume / nullif(day_volume, 0) AS peak_share
FROM (
    SELECT count_point_id, survey_date, hour, sum(flow) AS volume
    FROM count_rows
    WHERE count_point_id IS NOT NULL AND counted_at IS NOT NULL AND flow IS NOT NULL
    GROUP BY ALL
)
GROUP BY count_point_id, survey_date
