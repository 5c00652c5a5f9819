-- uses: judged_landing_lines
SELECT file_name, status,
       count(*) FILTER (shape = 'blank') AS blank_lines, count(*) FILTER (shape = 'broken') AS broken_lines,
       count(*) FILTER (shape = 'short') AS short_lines, count(*) FILTER (shape = 'long') AS long_lines,
       count(*) FILTER (shape = 'full') AS full_lines
FROM (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN line_text = '' THEN 'blank' WHEN fields IS NULL THEN 'broken'
                   WHEN len(fields) < 15 THEN 'short' WHEN len(fields) > 15 THEN 'long' ELSE 'full' END AS shape
    FROM judged_landing_lines
)
GROUP BY ALL
