-- The weather dimension, still with the authority of each row.
-- uses: line_pieces, areas
SELECT region_auth_id AS reporting_authority, slot || region_auth_id AS weather_id, condition,
       coalesce((day_before + ((day - day_before) // 2)::INT)::TIMESTAMP, reported_at) AS from_date,
       coalesce((day + ((day_after - day) // 2)::INT)::TIMESTAMP, reported_at) AS to_date
FROM (
    SELECT *, lag(day) OVER in_order AS day_before, lead(day) OVER in_order AS day_after
    FROM (
        SELECT *, strftime(report_date, '%Y%m%d') || left(time_text, 2) AS slot, reported_at::DATE AS day
        FROM line_pieces JOIN areas USING (authority_code)
    )
    WINDOW in_order AS (
        PARTITION BY region_auth_id
        ORDER BY slot NULLS FIRST, reported_at NULLS FIRST, condition NULLS FIRST, line_id
    )
)
