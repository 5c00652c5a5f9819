WITH cells AS (
    SELECT column_name, nullif(text, '') AS value, weight
    FROM (SELECT * EXCLUDE (count_point_id, delivered_on), 1 AS weight FROM traffic_counts
          UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
)
SELECT column_name,
       (sum(n) FILTER (value IS NULL))::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled_rows,
       count(value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0)::BIGINT AS top_rows
FROM (SELECT column_name, value, sum(weight) AS n FROM cells GROUP BY ALL)
GROUP BY column_name
