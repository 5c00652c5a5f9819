-- Every landed line with its fields, null if its quoting is broken, and the status of its file.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM landing_lines
), split AS (
    SELECT *, CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || ',' AS text,
           CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
               regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM marked
)
SELECT *, CASE
    WHEN NOT regexp_full_match(file_name, '(?s)mainData.*\.csv') THEN 'ignored'
    WHEN bool_or(is_header
                 AND fields[1:4] = ['count_point_id', 'direction_of_travel', 'count_date', 'hour']
                 AND fields[5] IN ('local_authoirty_ons_code', 'local_authority_ons_code')
                 AND fields[6:] = ['road_name', 'road_category', 'road_type', 'pedal_cycles',
                                   'two_wheeled_motor_vehicles', 'cars_and_taxis', 'buses_and_coaches',
                                   'lgvs', 'all_hgvs', 'all_motor_vehicles']) OVER (PARTITION BY file_name)
    THEN 'accepted' ELSE 'bad_header' END AS status
FROM split
