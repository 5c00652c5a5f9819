-- Every weather line with its four pieces, its date and its moment.
SELECT *,
       CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/(19|20)\d\d')
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS report_date,
       CASE WHEN regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d')
            THEN report_date + try_cast(time_text AS TIME) END AS reported_at
FROM (
    SELECT *,
           regexp_extract_all(line_text, '(?s)of (.*) on', 1)[1] AS authority_code,
           regexp_extract_all(line_text, '(?s) on (.*) at', 1)[1] AS date_text,
           regexp_extract_all(line_text, '(?s)at (.*) the', 1)[1] AS time_text,
           regexp_extract_all(line_text, '(?s)reported: (.*)', 1)[1] AS condition
    FROM weather_lines
)
